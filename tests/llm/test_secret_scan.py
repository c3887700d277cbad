"""Tests for secret scanning. All credentials in this file are fake."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.samples import (
    frame,
    make_edge_case_documents,
    table,
    with_conflicting_columns,
    write_tables,
)
from touchline.llm import queries
from touchline.llm.secret_scan import FORMAT_RULES, RULES, find_secrets, redact_secrets
from touchline.llm.texts import TextBuffer
from touchline.llm.trigrams import (
    MATCH_ALL,
    AllOf,
    TrigramIndex,
    build_trigram_query,
    trigrams_of,
)

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
TEXT_FRAGMENTS = (
    *(
        "Token",
        "SECRET",
        "ſecret",
        "api_Key",
        "apikey",
        "passwd",
        "password",
        "=",
        ": ",
        " = ",
        '"',
        "'",
        " ",
        "\n",
    ),
    *("AKIA", "akia", "MADEUP0", "0123abcd", "deadbee", "xyz-", "é😀"),
)
PATTERNS = st.recursive(
    st.sampled_from(
        [
            "a",
            "B",
            "abc",
            "cab",
            "é",
            ".",
            "[ab]",
            "[^a]",
            "[a-c]",
            r"\b",
            r"\w",
            "(?!ab)",
            "(?i:bc)",
        ]
    ),
    lambda children: st.one_of(
        st.builds("{}{}".format, children, children),
        st.builds("({}|{})".format, children, children),
        st.builds(
            "(?:{}){}".format,
            children,
            st.sampled_from(["?", "+", "*", "{2}", "{1,3}", "{4,}"]),
        ),
    ),
    max_leaves=5,
)


def reference_secret_scan(doc_id: int | None, text: str | None) -> dict:
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    spans_text = ",".join(span for *_, span in spans)
    counts = {f"n_{kind}": spans_text.count(kind) for kind in REFERENCE_RULES}
    return {
        "doc_id": doc_id,
        **counts,
        "base_sha256": sha256(spans_text.encode()).hexdigest(),
        "spans": spans_text,
    }


def test_secret_findings_match_full_scan(spark, tmp_path):
    rng = random.Random(3)
    docs = [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=80))) for doc_id in range(1500)
    ] + make_edge_case_documents()
    docs.append((8000, "é " * 3_000_000 + "token=made-up-at-the-end"))
    expected = [reference_secret_scan(*doc) for doc in docs]
    assert all(
        sum(row[f"n_{kind}"] for row in expected) > 10 for kind in REFERENCE_RULES
    )
    assert_same_rows(
        queries.secret_findings(spark, write_tables(tmp_path, documents=table(docs))),
        expected,
    )


@settings(deadline=None, max_examples=300)
@given(
    PATTERNS,
    st.lists(
        st.lists(st.sampled_from(["a", "B", "abc", "cab", "é", "C "]), max_size=6).map(
            "".join
        )
    ),
)
def test_trigram_index_has_no_false_negatives(pattern, values):
    compiled = re.compile(pattern, re.ASCII)
    query = build_trigram_query(compiled)
    candidates = TrigramIndex(
        TextBuffer.of(pa.array(values, pa.string())), trigrams_of(query)
    ).candidates(query)
    assert {row for row, value in enumerate(values) if compiled.search(value)} <= set(
        candidates
    )


def test_only_rules_without_required_trigrams_need_full_scan():
    query_by_kind = {
        rule.kind: build_trigram_query(re.compile(rule.pattern, re.ASCII))
        for rule in RULES
    }
    assert [kind for kind, query in query_by_kind.items() if query == MATCH_ALL] == [
        "hex"
    ]
    assert query_by_kind["access"] == AllOf(frozenset({b"aki", b"kia"}))
    texts = TextBuffer.of(pa.array(["a TOKEN", "tok", "en", "plain", "my api_key"]))
    assert TrigramIndex(texts, trigrams_of(query_by_kind["assign"])).candidates(
        query_by_kind["assign"]
    ).tolist() == [0, 4]


def test_detects_each_known_credential_format(spark):
    examples = {
        "private_key": "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA==\n-----END TEST PRIVATE KEY-----",
        "github": "ghp_" + "x" * 36,
        "slack": "xoxb-" + "x" * 12,
        "stripe": "sk_live_" + "x" * 20,
        "google": "AIza" + "x" * 35,
        "jwt": "eyJxxxxxxxxx.eyJxxxxxxxxx.xxx",
        "url_password": "https://nobody:made-up@example.com/",
    }
    findings_df = find_secrets(
        spark.createDataFrame(examples.items(), "name string, text string")
    )
    assert dict(findings_df.select("name", "secrets.kind").collect()) == {
        rule.kind: [rule.kind] for rule in FORMAT_RULES
    }


def test_redaction_replaces_only_the_secret_value(spark):
    docs = [
        (1, 'é token = "0123456789abcdef0123.x" and 0123456789abcdef'),
        (2, "token = short"),
        (3, None),
        (4, ""),
    ]
    redacted = dict(redact_secrets(frame(spark, docs)).collect())
    assert redacted == dict(docs) | {1: 'é token = "[REDACTED]" and [REDACTED]'}


def test_handles_conflicting_columns_and_empty_input(spark):
    assert find_secrets(
        with_conflicting_columns(frame(spark, [(1, "a")]), "secrets", "kind")
    ).collect() == [(1, "a", [], "mine")]
    assert find_secrets(redact_secrets(frame(spark, []))).collect() == []
