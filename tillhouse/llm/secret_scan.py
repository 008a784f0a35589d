"""Credential detection and redaction, with all rules compiled into one automaton."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    merge_spans,
    build_list_array,
    row_indices_at,
)
from tillhouse.llm.automaton import SEPARATOR, Automaton
from tillhouse.llm.tasks import Columns, select_keyed_texts, make_text_udf
from tillhouse.llm.texts import Texts


class Rule(NamedTuple):
    """A `secret` pattern directly preceded by a `lead` prefix pattern. Only the secret is redacted.

    Matches are leftmost-longest and non-overlapping within a rule. A match whose secret is shorter
    than `min_length` bytes is dropped, but still consumes its input. The reported span covers the
    secret, or the whole match if `reports_lead` is set.
    """

    kind: str
    secret: str
    min_length: int = 1
    lead: str = ""
    reports_lead: bool = False


# Values assigned to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        min_length=8,
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        reports_lead=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# The base rules plus the published formats of common keys and tokens.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("github_token", r"(gh[oprsu]|github_pat)_[A-Za-z0-9_]+", min_length=40),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    Rule("stripe_key", r"[rs]k_live_[A-Za-z0-9]+", min_length=28),
    Rule("google_key", r"AIza[A-Za-z0-9_-]+", min_length=39),
    Rule(
        "web_token",
        r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+",
        min_length=30,
    ),
    Rule("bearer", r"[A-Za-z0-9+/_.=-]+", min_length=24, lead=r"Bearer +"),
)

REDACTION = "[REDACTED]"


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Return each document's `doc_id` and `secrets`, an array of (`kind`, `start`, `end`).

    Offsets are in code points, with an exclusive end. Secrets are sorted by start, then by rule
    order. Secrets of different kinds may overlap. Null or empty text has no secrets, and each
    duplicate row gets its own array. No shuffle is required.

    The span of an assignment runs from its name to the end of its value.
    """
    scan_udf = make_text_udf(
        docs.sparkSession,
        _get_scanner(tuple(rules)).locate,
        "secrets array<struct<kind: string, start: long, end: long>>",
    )
    return select_keyed_texts(docs).select(
        "doc_id", scan_udf("text")["secrets"].alias("secrets")
    )


def redact_secrets(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Replace each secret in `text` with `REDACTION`, preserving all rows and columns of `docs`.

    Overlapping or adjacent secrets are merged into one redaction. Null text stays null.
    """
    redact_udf = make_text_udf(
        docs.sparkSession, _get_scanner(tuple(rules)).redact, "changed string"
    )
    return docs.withColumn("text", coalesce(redact_udf("text")["changed"], "text"))


class Scanner:
    """Finds the match start offsets for all rules in a single pass over the bytes.

    Matches are rare, and a rule's own automaton runs only at those offsets to find the secret's span.
    """

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = rules
        self._starts = Automaton.finding_starts(
            [f"({rule.lead})({rule.secret})" for rule in rules]
        )
        self._leads = [rule.lead and Automaton.matching(rule.lead) for rule in rules]
        self._secrets = [Automaton.matching(rule.secret) for rule in rules]

    def locate(self, texts: Texts) -> Columns:
        rows, starts, ends, rule_ids = self._scan(texts, with_leads=True)
        continuation_bytes = np.flatnonzero(texts.symbols >> 6 == 0b10)
        doc_offsets, starts, ends = (
            offsets - np.searchsorted(continuation_bytes, offsets)
            for offsets in (texts.bounds[rows], starts, ends)
        )
        kinds = pa.array([rule.kind for rule in self._rules]).take(rule_ids)
        secrets = build_list_array(
            rows,
            len(texts),
            kind=kinds,
            start=starts - doc_offsets,
            end=ends - doc_offsets,
        )
        return {"secrets": secrets}

    def redact(self, texts: Texts) -> Columns:
        """Return redacted texts, with null for unchanged ones to avoid copying them to the JVM."""
        rows, starts, ends = merge_spans(*self._scan(texts, with_leads=False)[:3])
        stripped = texts.without(starts, ends)
        marker = np.frombuffer(REDACTION.encode(), np.uint8)
        insert_offsets = np.repeat(
            starts - lengths_to_offsets(ends - starts)[:-1], len(marker)
        )
        counts = np.bincount(rows, minlength=len(texts))
        redacted = Texts(
            np.insert(stripped.symbols, insert_offsets, np.tile(marker, len(rows))),
            stripped.bounds + len(marker) * lengths_to_offsets(counts),
        )
        changed_rows = pa.array(np.arange(len(texts)), mask=counts == 0)
        return {"changed": redacted.to_arrow().take(changed_rows)}

    def _scan(self, texts: Texts, with_leads: bool) -> tuple[np.ndarray, ...]:
        """Return the row, start byte, end byte and rule index of every secret, in batch order.

        Args:
            with_leads: include the prefix in the span for rules that set `reports_lead`.
        """
        delimited = texts.terminated(SEPARATOR)
        states = self._starts.run(delimited.symbols[::-1])[::-1]
        hits = np.flatnonzero(self._starts.accepts.any(axis=1)[states])
        data, matches = delimited.symbols.tobytes(), []
        for rule_id, rule in enumerate(self._rules):
            starts = hits[self._starts.accepts[states[hits], rule_id]]
            cursor = 0
            while (leftmost := np.searchsorted(starts, cursor)) < len(starts):
                match_start = int(starts[leftmost])
                start, end = self._secret_of(rule_id, data, match_start)
                cursor = max(end, match_start + 1)
                if end - start >= rule.min_length:
                    matches.append(
                        (
                            match_start if with_leads and rule.reports_lead else start,
                            rule_id,
                            end,
                        )
                    )
        starts, rule_ids, ends = np.array(sorted(matches), np.int64).reshape(-1, 3).T
        rows = row_indices_at(delimited.bounds, starts)
        return rows, starts - rows, ends - rows, rule_ids

    def _secret_of(
        self, rule_id: int, data: bytes, match_start: int
    ) -> tuple[int, int]:
        """Return the longest secret span after the longest prefix at `match_start` that has one."""
        prefix = self._leads[rule_id]
        secret = self._secrets[rule_id]
        prefix_ends = prefix.match_ends(data, match_start) if prefix else [match_start]
        return next(
            (start, ends[-1])
            for start in reversed(prefix_ends)
            if (ends := secret.match_ends(data, start))
        )


@lru_cache(maxsize=4)
def _get_scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)
