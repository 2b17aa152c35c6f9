"""Format conversations as training texts with a loss mask, and parse those texts back into turns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.llm.reply_trees import select_best_paths


def _escape_regex(text: str) -> str:
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``before_role``, the role, ``before_text``, the text and ``after_text``.

    All three delimiters start with ``<``. When a delimiter appears inside a role or text, its ``<`` is escaped as
    ``&lt;``, and an ``&`` that could be mistaken for an escape sequence becomes ``&amp;``. Other text is unchanged.
    """

    before_role: str = "<turn>"
    before_text: str = "<text>"
    after_text: str = "</turn>"

    def __post_init__(self):
        for i, delimiter in enumerate(self._controls):
            if (
                not delimiter.startswith("<")
                or len(delimiter) < 2
                or set("<&") & set(delimiter[1:])
            ):
                raise ValueError(
                    f"{delimiter!r} must start with '<', go on, and hold no other '<' and no '&'"
                )
            if any(
                other.startswith(delimiter)
                for other in self._controls[:i] + self._controls[i + 1 :]
            ):
                raise ValueError(
                    f"{delimiter!r} is the start of another control string"
                )

    @property
    def _controls(self) -> tuple[str, str, str]:
        return self.before_role, self.before_text, self.after_text

    def escape(self, text: Column) -> Column:
        """Escape any delimiters in ``text``. Null becomes an empty string."""
        delimiter_pattern = f"<(?={'|'.join(_escape_regex(delimiter[1:]) for delimiter in self._controls)})"
        amp_escaped = F.regexp_replace(
            F.coalesce(text, F.lit("")), "&(?=lt;|amp;)", "&amp;"
        )
        return F.regexp_replace(amp_escaped, delimiter_pattern, "&lt;")

    def unescape(self, text: Column) -> Column:
        return F.replace(
            F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&")
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

        def parse_turn(formatted_turn: Column) -> Column:
            role = F.substring_index(
                F.substring_index(formatted_turn, self.before_text, 1),
                self.before_role,
                -1,
            )
            text = F.substring_index(formatted_turn, self.before_text, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, _escape_regex(self.after_text)), ""),
            parse_turn,
        )

    def loss_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract the unescaped text of each span in a loss mask."""
        return F.transform(
            loss_spans,
            lambda span: self.unescape(
                formatted.substr(span["start"] + 1, span["end"] - span["start"])
            ),
        )


def format_reply_trees(
    messages_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    paths_per_tree: int | None = 1,
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format each path from :func:`~feedhouse.llm.reply_trees.select_best_paths` as one row.

    The columns are ``tree_id``, ``branch``, ``branch_score``, ``formatted`` and ``loss_spans``: the ``start`` and
    exclusive ``end``, in code points, of each text whose role is in ``loss_roles``. Null roles and texts become
    empty strings, and ``select_best_paths`` handles malformed messages. Each aggregation group holds only the turns
    of a single path. Empty input returns no rows.
    """
    role = template.escape(F.col("role"))
    turns_df = select_best_paths(messages_df, paths_per_tree).select(
        "tree_id",
        "branch",
        "branch_score",
        "turn",
        F.col("role").isin(list(loss_roles)).alias("is_learnt"),
        F.concat(F.lit(template.before_role), role, F.lit(template.before_text)).alias(
            "head"
        ),
        template.escape(F.col("text")).alias("body"),
    )
    window = (
        Window.partitionBy("tree_id", "branch")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    tail_len = len(template.after_text)
    ends_df = turns_df.withColumn(
        "end",
        F.sum(F.length("head") + F.length("body") + tail_len).over(window) - tail_len,
    )
    formatted_turn = F.struct(
        "turn", F.concat("head", "body", F.lit(template.after_text)).alias("written")
    )
    span = F.when(
        F.col("is_learnt"),
        F.struct((F.col("end") - F.length("body")).alias("start"), "end"),
    )
    return ends_df.groupBy("tree_id", "branch", "branch_score").agg(
        F.array_join(F.sort_array(F.collect_list(formatted_turn))["written"], "").alias(
            "formatted"
        ),
        F.sort_array(F.collect_list(span)).alias("loss_spans"),
    )
