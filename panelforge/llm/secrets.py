"""Secrets in texts, found by one deterministic automaton for all rules.

The combined automaton reads every byte once and reports where the beginning of a rule is complete.
There the rule's own automata give the span: read backwards for where it begins, forwards for how
far it goes.  Spans of a rule are leftmost and do not overlap; short matches are dropped, but
what they cover is used up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.automaton import compile_rules
from panelforge.llm.hashing import as_bytes


class Rule(NamedTuple):
    """``trigger`` is how ``pattern`` begins, just long enough to be rare.  A span counts from
    ``least`` bytes on, measured from the trigger's last byte if ``value_only``, else whole."""

    kind: str
    pattern: str
    trigger: str
    least: int
    value_only: bool = False
    any_case: bool = False


_NAMED = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]"""
BASE_RULES = (
    Rule("assign", _NAMED + "+", _NAMED, 12, value_only=True, any_case=True),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]", 18),
    Rule("hex", "[0-9a-f]+", "[0-9a-f]{16}", 16),
)
# Credentials with a fixed public form: key files, code-host tokens, chat tokens, signed web tokens.
# A key reaches to its end line; without one, the opening line is marked.
_KEY_BODY = "[A-Za-z0-9+/=: \t\r\n]*-----END ([A-Z]+ )*PRIVATE KEY-----"
MORE_RULES = (
    Rule("private_key", f"-----BEGIN ([A-Z]+ )*PRIVATE KEY-----({_KEY_BODY})?", "-----BEGIN ", 1),
    Rule("code_host", "gh[pousr]_[A-Za-z0-9]+", "gh[pousr]_[A-Za-z0-9]", 40),
    Rule("chat", "xox[abprs]-[A-Za-z0-9-]+", "xox[abprs]-[A-Za-z0-9]", 15),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", "eyJ[A-Za-z0-9]", 20),
)
RULES = BASE_RULES + MORE_RULES
# A secret's beginning is looked for this far back, doubled until it is found to be inside.
LOOK_BACK = 256


class Scanner:
    """Finds the spans of ``rules`` in UTF-8 bytes."""

    def __init__(self, rules: tuple[Rule, ...] = RULES) -> None:
        self.rules = rules
        self.every = compile_rules([(r.trigger, r.any_case) for r in rules], anywhere=True)
        self.backwards = [compile_rules([(r.trigger, r.any_case)], backwards=True) for r in rules]
        self.forwards = [compile_rules([(r.pattern, r.any_case)]) for r in rules]

    def spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """``(start, end, rule)`` in bytes, in order of start, then rule."""
        used, found = [0] * len(self.rules), []
        # Up to where a rule is known to lead nowhere: a beginning inside a failed match fails as well.
        barren = [0] * len(self.rules)
        for at, rules in self.every.hits(data):
            for rule in rules:
                if at <= max(used[rule], barren[rule]):
                    continue
                start = self._start(data, at, rule, used[rule])
                if start is None:
                    continue
                length, read = self._length(data, start, at, rule)
                if length < 0:
                    barren[rule] = start + read
                    continue
                end = start + length
                used[rule] = end
                spec = self.rules[rule]
                if end - (at - 1 if spec.value_only else start) >= spec.least:
                    found.append((start, end, rule))
        return sorted(found)

    def _start(self, data: bytes, end: int, rule: int, floor: int) -> int | None:
        back = LOOK_BACK
        while True:
            low = max(floor, end - back)
            length = self.backwards[rule].longest(data[low:end][::-1])
            if low == floor or 0 < length < end - low:
                return end - length if length > 0 else None
            back *= 2

    def _length(self, data: bytes, start: int, reached: int, rule: int) -> tuple[int, int]:
        ahead = max(LOOK_BACK, 2 * (reached - start))
        while True:
            length, read = self.forwards[rule].read(data[start : start + ahead])
            if read < ahead or start + ahead >= len(data):
                return length, read
            ahead *= 2


def _listed(spans: list[tuple[int, int, int]], rules: tuple[Rule, ...]) -> str:
    return ",".join(f"{rules[r].kind}:{a}:{b}" for a, b, r in spans)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every whole text.

    Returns one row per row of ``docs``: the id, ``n_assign``, ``n_access`` and ``n_hex`` (spans of
    the base rules), ``base_sha256`` (of the base spans' list) and ``spans`` (the list of all
    spans).  A list holds kind:start:end by start, then kind; offsets count code points and the
    end is exclusive.  Missing and empty texts have no spans and the hash of an empty list.
    Repeated rows are scanned alike; an empty table gives an empty result.
    """
    scanner = Scanner()

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_base = len(BASE_RULES)
        for batch in batches:
            counts, digests, lists = [[] for _ in BASE_RULES], [], []
            for data in as_bytes(batch.column(1)):
                spans = scanner.spans(data)
                if spans and not data.isascii():
                    spans = [(a := len(data[:start].decode()), a + len(data[start:end].decode()), rule)
                             for start, end, rule in spans]
                base = [s for s in spans if s[2] < n_base]
                for rule, column in enumerate(counts):
                    column.append(sum(s[2] == rule for s in base))
                digests.append(hashlib.sha256(_listed(base, RULES).encode()).hexdigest())
                lists.append(_listed(spans, RULES))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, pa.int64()) for c in counts],
                 pa.array(digests, pa.string()), pa.array(lists, pa.string())],
                ["id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return own.mapInArrow(
        scanned, "id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    ).withColumnRenamed("id", id_col)
