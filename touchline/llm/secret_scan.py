"""Detect and redact credentials using a trigram index.

The index is partitioned by document: each block within a task has its own postings, so candidates are verified
locally and no text is shuffled. A rule's regex runs only on texts that match its trigram query; a rule with no
required trigrams runs on every text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.texts import TextBuffer, map_texts
from touchline.llm.trigrams import TrigramIndex, build_trigram_query, trigrams_of

INDEX_BLOCK_BYTES = 2 << 20


@dataclass(frozen=True)
class Rule:
    """A detection regex, compiled with `re.ASCII`, whose capture `group` holds the secret.

    Matches whose secret is shorter than `min_length` are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


class Finding(NamedTuple):
    """The spans of a match and the secret within it, as end-exclusive code point offsets."""

    kind: str
    start: int
    end: int
    secret_start: int
    secret_end: int


FINDINGS_SCHEMA = "array<struct<kind string, start long, end long, secret_start long, secret_end long>>"

BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]{1,31}-----)?",
    ),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[\w-]{35}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]+"),
    Rule("url_password", r"://[^\s:/@]+:([^\s/@]+)@", 1),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a `secrets` column with each rule's leftmost non-overlapping matches in the full `text`, as `Finding`s.

    Findings are sorted by start offset, then by rule order. Null or empty text has no findings. Rows are scanned
    independently, and empty input returns no rows. Other columns pass through, and an existing `secrets` is replaced.
    """
    return docs.withColumn(
        "secrets",
        map_texts(_SecretScanner(rules).listed, FINDINGS_SCHEMA, INDEX_BLOCK_BYTES),
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace every secret in `text` with `placeholder`, merging overlapping or adjacent secrets.

    All rows and other columns are preserved, and null text stays null.
    """
    scanner = _SecretScanner(rules)
    redacted = map_texts(
        lambda texts: scanner.redacted(texts, placeholder), "string", INDEX_BLOCK_BYTES
    )
    return docs.withColumn("text", F.coalesce(redacted, "text"))


class _SecretScanner:
    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._queries = [build_trigram_query(pattern) for pattern in self._patterns]
        self._trigrams = set().union(*map(trigrams_of, self._queries))

    def listed(self, texts: TextBuffer) -> pa.Array:
        fields = [
            ("kind", pa.string()),
            *((name, pa.int64()) for name in Finding._fields[1:]),
        ]
        return pa.array(self._findings(texts), pa.list_(pa.struct(fields)))

    def redacted(self, texts: TextBuffer, placeholder: str) -> pa.Array:
        """Return the redacted text for rows with findings, and null for all other rows."""
        redacted_texts = [
            (
                _redact(texts[row].decode(errors="replace"), findings, placeholder)
                if findings
                else None
            )
            for row, findings in enumerate(self._findings(texts))
        ]
        return pa.array(redacted_texts, pa.string())

    def _findings(self, texts: TextBuffer) -> list[list[Finding]]:
        index = TrigramIndex(texts, self._trigrams)
        findings_by_row: list[list[Finding]] = [[] for _ in range(len(texts))]
        for rule, pattern, query in zip(self._rules, self._patterns, self._queries):
            for row in index.candidates(query):
                findings_by_row[row] += (
                    Finding(rule.kind, *match.span(), *match.span(rule.group))
                    for match in pattern.finditer(texts[row].decode(errors="replace"))
                    if len(match[rule.group] or "") >= rule.min_length
                )
        return [
            sorted(findings, key=lambda finding: finding.start)
            for findings in findings_by_row
        ]


def _redact(text: str, findings: list[Finding], placeholder: str) -> str:
    unredacted_parts, last_end = [], 0
    for start, end in sorted(
        (finding.secret_start, finding.secret_end) for finding in findings
    ):
        if start > last_end or not unredacted_parts:
            unredacted_parts.append(text[last_end:start])
        last_end = max(last_end, end)
    return placeholder.join([*unredacted_parts, text[last_end:]])
