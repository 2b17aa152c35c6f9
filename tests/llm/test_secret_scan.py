"""All credentials in this file are synthetic test data."""

import hashlib
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedhouse.llm.jobs import secret_findings
from feedhouse.llm.trigrams import TrigramIndex, trigram_query
from tests.llm.samples import EDGE_CASE_TEXTS, documents, get_executed_plan, prose

HEX = "0123456789abcdef"

TRICKY_TEXTS = [
    f'😀é TOKEN = "{HEX}" and Api_Key\':made/up+value==',
    "password=elevenchars",
    "token=secret: swallowed-by-the-short-match",
    "ſecret=not-an-ascii-letter toKen=nor-is-the-kelvin-sign".replace("K", "\u212a"),
    "passwd\t=tabs-are-no-spaces",
    f"AKIA{'X' * 13} AKIA{'X' * 14} akia{'X' * 16} secret=AKIA{'0' * 16}",
    f"{HEX[:-1]} {HEX.upper()} x{HEX}{HEX}g",
    f"{prose(1, 60_000)} apikey={HEX}",
]

SECRET_FORMATS = {
    "private_key": (
        "-----BEGIN TEST PRIVATE KEY-----\n",
        "TUFERSBVUA==\nTUFERSBVUA==\n",
        "-----END",
    ),
    "github_token": ("use ", "ghp_" + "Z" * 36, "."),
    "slack_token": ("use ", "xoxb-made-up-for-a-test", "."),
    "web_token": ("use ", "eyJMADEUPxxx.eyJMADEUPxxx.MADEUPxxx", "."),
    "bearer": ("Authorization: Bearer ", "made-up-for-a-test", "\n"),
    "url_password": ("https://user:", "made-up", "@host.example/"),
}

subjects = st.lists(st.sampled_from(["abc", "bcA", "CAB", *"abBé "]), max_size=5).map(
    "".join
)
atoms = st.sampled_from(
    [
        "abc",
        "bcA",
        "a",
        "B",
        "é",
        "[ab]",
        "[^a]",
        "[a-c]",
        ".",
        r"\b",
        r"\w",
        "(?=a)",
        "(?i:cab)",
    ]
)
patterns = st.recursive(
    atoms,
    lambda inner: st.lists(inner, min_size=2, max_size=4).map("".join)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "(?:{}){}".format, inner, st.sampled_from(["?", "+", "*", "{2}", "{0}", "+?"])
    ),
    max_leaves=7,
)


def plain_base_spans(text: str | None) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def candidates(pattern: str, texts: list[str | None]) -> list[int]:
    query = trigram_query(pattern)
    return (
        TrigramIndex(pa.array(texts, pa.string()), query.trigrams())
        .candidates(query)
        .tolist()
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(patterns, st.lists(subjects, min_size=8))
def test_trigram_query_has_no_false_negatives(pattern, texts):
    matching_indices = {
        i for i, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
    }
    assert matching_indices <= set(candidates(pattern, texts))


def test_index_prunes_texts_missing_required_trigram():
    texts = ["my API_KEY", "apikey", "api and key", "tok", "en", None, "ken tok oke"]
    assert candidates(r"(token|api_?key)\s*=\w+", texts) == [0, 1, 6]
    assert candidates("(?u:(?i:secret))", ["ſecret"]) == [0]


def test_secret_findings_match_full_regex_scan(spark, small_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *TRICKY_TEXTS,
        *pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist(),
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    findings_df = secret_findings(spark, str(tmp_path))
    assert get_executed_plan(findings_df).count("ArrowEvalPython") == 1
    for row, spans in zip(
        sorted(findings_df.collect()), map(plain_base_spans, texts), strict=True
    ):
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [serialized_spans.count(kind) for kind in ("assign", "access", "hex")]
        assert row[1:] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
