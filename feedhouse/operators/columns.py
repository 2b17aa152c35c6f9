"""Multi-column DataFrame transformations."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.text import LINE_BREAK_CHARS, quoted, sanitize_text
from feedhouse.schemas import Schema


def align_columns(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the columns of ``schema`` by name, filling missing columns with typed nulls."""
    existing_cols = set(df.columns)
    source_exprs = {
        name: quoted(name) if name in existing_cols else "NULL" for name in schema
    }
    return df.selectExpr(
        *[
            f"CAST({source_exprs[name]} AS {schema[name]}) AS {quoted(name)}"
            for name in schema
        ]
    )


def stringify(df: DataFrame) -> DataFrame:
    """Cast every column to string, preserving nulls."""
    return align_columns(df, dict.fromkeys(df.columns, "string"))


def _select_with_overrides(
    df: DataFrame, columns: Sequence[str], overrides: Mapping[str, str]
) -> DataFrame:
    return df.selectExpr(
        *[f"{overrides.get(name, quoted(name))} AS {quoted(name)}" for name in columns]
    )


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    string_cols = {
        name: quoted(name) for name, sql_type in df.dtypes if sql_type == "string"
    }
    return _select_with_overrides(
        df,
        df.columns,
        {name: f"IF({col} = '', NULL, {col})" for name, col in string_cols.items()},
    )


def with_non_null_column(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive ``expr`` as ``output_col`` and drop the rows where it is null.

    Spark inlines a column's expression into any filter on it. Wrapping it in a generator evaluates it only once.
    """
    return df.withColumn(output_col, F.explode(F.array(expr))).filter(
        f"{quoted(output_col)} IS NOT NULL"
    )


def group_columns_by_kind[Kind](
    column_kinds: Mapping[str, Kind],
) -> dict[Kind, list[str]]:
    """Group column names by the type or function they map to."""
    return {
        kind: [name for name in column_kinds if column_kinds[name] == kind]
        for kind in column_kinds.values()
    }


def as_array(columns: Iterable[str]) -> Column:
    """Combine the given columns into a single array column."""
    return F.expr(f"array({', '.join(map(quoted, columns))})")


def transform_columns(
    df: DataFrame, transforms: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Replace each column in ``transforms`` with the result of its function.

    Columns that share a function are transformed as one array. Repeating an expression for dozens of
    columns generates a method too large for the JVM to JIT-compile, which runs several times slower.
    """
    arrays, overrides = {}, {}
    for group_index, (func, columns) in enumerate(
        group_columns_by_kind(transforms).items()
    ):
        arrays[f"_cells{group_index}"] = F.transform(as_array(columns), func)
        overrides |= {
            name: f"_cells{group_index}[{i}]" for i, name in enumerate(columns)
        }
    return _select_with_overrides(df.withColumns(arrays), df.columns, overrides)


def sanitize_columns(
    df: DataFrame, columns: Sequence[str], delimiter: str
) -> DataFrame:
    """Sanitize ``columns`` for a delimited file and replace empty strings with null.

    Most rows need no changes, so a single check across all their values lets them skip sanitization.
    """
    values = as_array(columns)
    unsafe_chars = "".join(
        f"\\x{{{ord(char):x}}}" for char in LINE_BREAK_CHARS + delimiter
    )
    is_dirty = F.array_contains(values, "") | F.concat_ws("", values).rlike(
        f"[{unsafe_chars}]"
    )
    sanitized = F.transform(
        values, lambda value: F.when(value != "", sanitize_text(value, delimiter))
    )
    overrides = {name: f"_cells[{i}]" for i, name in enumerate(columns)}
    return _select_with_overrides(
        df.withColumn("_cells", F.when(is_dirty, sanitized).otherwise(values)),
        df.columns,
        overrides,
    )


def select_and_rename(
    df: DataFrame, columns: Sequence[str], rename_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Select ``columns`` in order with lowercase names, raising ``ValueError`` if any is missing.

    Columns in ``rename_map`` are selected by their new name and shadow any existing column with that name.
    """
    source_cols = {name.lower(): name for name in df.columns}
    rename_map = {old.lower(): new.lower() for old, new in (rename_map or {}).items()}
    renamed_cols = {
        new: source_cols.pop(old)
        for old, new in rename_map.items()
        if old in source_cols
    }
    source_cols |= renamed_cols
    output_cols = [name.lower() for name in columns]
    missing_cols = [name for name in output_cols if name not in source_cols]
    if missing_cols:
        raise ValueError(f"missing columns: {', '.join(missing_cols)}")
    return df.selectExpr(
        *[f"{quoted(source_cols[name])} AS {quoted(name)}" for name in output_cols]
    )


def first_index_by_name(names: Sequence[str]) -> dict[str, int]:
    """Map each lowercased name to the index of its first occurrence."""
    indices: dict[str, int] = {}
    for i, name in enumerate(names):
        indices.setdefault(name.lower(), i)
    return indices


def drop_repeated_columns(df: DataFrame) -> DataFrame:
    """Drop columns with duplicate names (case-insensitive), keeping the first occurrence."""
    columns = df.columns
    first_indices = first_index_by_name(columns).values()
    indexed_df = df.toDF(*[f"c{i}" for i in range(len(columns))])
    return indexed_df.selectExpr(
        *[f"c{i} AS {quoted(columns[i])}" for i in first_indices]
    )


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
