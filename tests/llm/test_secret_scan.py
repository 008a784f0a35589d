"""Test the automaton-based secret scanner against Python's `re`. All credentials here are fake."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import create_corpus_df, normalize_rows, with_edge_case_rows
from tests.support import assert_same_rows
from tillhouse.llm.automaton import Automaton
from tillhouse.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    Scanner,
    find_secrets,
    redact_secrets,
)
from tillhouse.llm.texts import Texts

PATTERNS = [
    (
        "assign",
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 16),
    ("hex", r"([0-9a-f]+)", 32),
]
FRAGMENTS = [
    *(
        "Token",
        "passwd",
        "API_KEY",
        "apikey",
        "secret=",
        "toKen",
        "AKIA",
        "ABC123",
        " " * 150,
    ),
    *("0123456789abcdef", "0123456789abcde", "hunter2", "é", "🙂", *"=:\"' \n-"),
]
BASE_SCANNER = Scanner(BASE_RULES)


def by_regex(text):
    matches = [
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return [
        {"kind": kind, "start": start, "end": end}
        for start, _, end, kind in sorted(matches)
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), min_size=1)
)
def test_scanner_matches_regex_reference(texts):
    detected_spans = BASE_SCANNER.locate(Texts.of(pa.array(texts)))["secrets"]
    assert detected_spans.to_pylist() == list(map(by_regex, texts))


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_redaction_matches_regex_reference(text):
    masked_chars = list(text)
    for _, pattern, min_length in PATTERNS:
        for match in re.finditer(pattern, text):
            if len(match[1]) >= min_length:
                masked_chars[match.start(1) : match.end(1)] = "#" * len(match[1])
    (redacted_bytes,) = BASE_SCANNER.redact(Texts.of(pa.array([text])))[
        "changed"
    ].to_pylist()
    assert (redacted_bytes or text.encode()).decode() == re.sub(
        "#+", "[REDACTED]", "".join(masked_chars)
    )


@pytest.mark.parametrize(
    "pattern", ["a(b|c)*a", "(ab?){2,3}", "[^a]{2,}c", "(?i:A)b+|c{3}", "(a*b)?c"]
)
def test_automata_match_regex_reference(pattern):
    data = bytes(np.random.default_rng(8).choice(list(b"abc"), 300).tolist())
    forward = Automaton.matching(pattern)
    backward = Automaton.finding_starts([pattern])
    states = backward.run(np.frombuffer(data, np.uint8)[::-1])[::-1]
    regex = re.compile(pattern.encode())
    for start in range(len(data)):
        ends = [
            end
            for end in range(start, len(data) + 1)
            if regex.fullmatch(data, start, end)
        ]
        assert forward.match_ends(data, start) == ends
        assert backward.accepts[states[start], 0] == bool(ends)


def test_automata_are_minimal():
    assert len(Automaton.matching("(a|b)*abb").transitions) == 5
    assert len(Automaton.matching("aa*|a+|a{1,}a*").transitions) == 3


@pytest.mark.parametrize(
    "pattern", ["^a", "a+?", "(?=a)", r"(a)\1", "(a", "a)", r"\bx", "é"]
)
def test_rejects_unsupported_syntax(pattern):
    with pytest.raises(ValueError, match="unsupported"):
        Automaton.matching(pattern)


def test_default_rules_detect_additional_secret_types():
    secrets = {
        "private_key": "-----BEGIN FAKE PRIVATE KEY-----\nMadeUp==\n-----END FAKE PRIVATE KEY-----",
        "github_token": "ghp_" + "X" * 36,
        "slack_token": "xoxb-" + "X" * 20,
        "stripe_key": "sk_live_" + "X" * 24,
        "google_key": "AIza" + "X" * 35,
        "web_token": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
    }
    text = " ; ".join(
        [*secrets.values(), "ghp_short", "Bearer of news", "Bearer " + "X" * 24]
    )
    (detected_spans,) = (
        Scanner(DEFAULT_RULES).locate(Texts.of(pa.array([text])))["secrets"].to_pylist()
    )
    text_by_kind = {
        span["kind"]: text[span["start"] : span["end"]] for span in detected_spans
    }
    assert text_by_kind == secrets | {"bearer": "X" * 24} and len(
        detected_spans
    ) == len(text_by_kind)


def test_scans_edge_case_rows(spark):
    texts = [
        "é token=" + "ab" * 16,
        "token=token:longenough",
        "x " * 10**6 + "AKIA" + "Z" * 12,
    ]
    rows = with_edge_case_rows([*texts, "secret", "=abcdefghij"])
    expected = [(doc_id, by_regex(text)) for doc_id, text in normalize_rows(rows)]
    assert_same_rows(find_secrets(create_corpus_df(spark, rows)), expected)
    assert find_secrets(create_corpus_df(spark, [])).count() == 0


def test_redaction_changes_only_secrets(spark):
    text_with_secrets = f"é token = '{'ab' * 16}' and AKIA{'Z' * 12}"
    rows = [(1, text_with_secrets), (2, "0" * 32), (3, None), (4, "fine")]
    docs = create_corpus_df(spark, rows).coalesce(1)
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    expected = [
        (1, "é token = '[REDACTED]' and [REDACTED]"),
        (2, "[REDACTED]"),
        *rows[2:],
    ]
    assert_same_rows(redacted_df.select("doc_id", "text"), expected)
