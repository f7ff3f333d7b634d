"""Secret scanning with a single combined automaton for all rules.

One pass over the bytes finds the candidate match ends for every rule, at a cost independent of the number of rules.
The per-rule automata run only around those positions: backwards to find the match starts, then forwards to find the
longest match.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanlens.llm.automaton import SEPARATOR, Automaton, compile_patterns
from loanlens.llm.texts import map_texts


@dataclass(frozen=True)
class Rule:
    """A secret detection rule. Capture ``group`` (0 for the full match) must be at least ``min_length`` bytes long."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    def accepts(self, match: bytes) -> bool:
        """Return whether a match meets the minimum length."""
        captured = (
            re.fullmatch(self.pattern.encode(), match)[self.group]
            if self.group
            else match
        )
        return len(captured or b"") >= self.min_length


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN, min_length=6, group=2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Rules for other common credentials, based on their published formats.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN ([A-Z]+ )?PRIVATE KEY( BLOCK)?-----"),
    Rule("url_password", r"://[A-Za-z0-9._~%-]+:[^\s/@]+@"),
    Rule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", 40),
    Rule(
        "service_token", r"(gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]+", 24
    ),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def _find_match_starts(
    backward_automaton: Automaton, data: bytes, end_positions: list[int]
) -> list[int]:
    """Find candidate match starts by scanning backwards from the inclusive end positions. No byte is read twice."""
    starts, position = [], len(data)
    for end_position in reversed(end_positions):
        if end_position < position:
            state = 0
            for position in range(end_position, -1, -1):
                state = backward_automaton.step(state, data[position])
                if backward_automaton.accepts[state]:
                    starts.append(position)
                elif state == 0:
                    break
    return starts[::-1]


def _iter_matches(
    forward_automaton: Automaton, data: bytes, starts: list[int]
) -> Iterator[tuple[int, int]]:
    """Yield the non-overlapping leftmost-longest matches as (start, end)."""
    end = 0
    for start in starts:
        if start >= end:
            state = 0
            for position in range(start, len(data)):
                state = forward_automaton.step(state, data[position])
                if forward_automaton.accepts[state]:
                    end = position + 1
                elif forward_automaton.is_dead(state):
                    break
            yield start, end


class _Scanner:
    """Scans texts with the automata compiled from a set of rules."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        self.combined = compile_patterns(
            [rule.pattern for rule in rules], anywhere=True
        )
        self.backward = [
            compile_patterns([rule.pattern], anywhere=True, backwards=True)
            for rule in rules
        ]
        self.forward = [
            compile_patterns([rule.pattern], anywhere=False) for rule in rules
        ]

    def _byte_spans(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        states = self.combined.run(data)
        end_positions = np.flatnonzero((self.combined.accepts != 0)[states])
        rule_masks = self.combined.accepts[states[end_positions]]
        for rule_id, rule in enumerate(self.rules):
            starts = _find_match_starts(
                self.backward[rule_id],
                data,
                end_positions[rule_masks >> rule_id & 1 == 1].tolist(),
            )
            for start, end in _iter_matches(self.forward[rule_id], data, starts):
                if rule.accepts(data[start:end]):
                    yield start, rule_id, end

    def scan(self, texts: pa.StringArray) -> pa.ListArray:
        encoded_texts = texts.cast(pa.binary()).to_pylist()
        data = SEPARATOR.join(encoded_texts)
        spans = [[] for _ in encoded_texts]
        starts, rule_ids, ends = (
            np.array(sorted(self._byte_spans(data)), np.int64).reshape(-1, 3).T
        )
        text_starts = np.cumsum([0, *(len(encoded) + 1 for encoded in encoded_texts)])
        row_ids = np.searchsorted(text_starts, starts, side="right") - 1
        continuation_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 2)
        row_starts, starts, ends = (
            offsets - np.searchsorted(continuation_offsets, offsets)
            for offsets in (text_starts[row_ids], starts, ends)
        )
        for row_id, rule_id, start, end in zip(
            row_ids, rule_ids, starts - row_starts, ends - row_starts
        ):
            spans[row_id].append((self.rules[rule_id].kind, start, end))
        return pa.array(spans, _SPANS_TYPE)


@cache
def _compile_scanner(rules: tuple[Rule, ...]) -> _Scanner:
    return _Scanner(rules)


def with_secrets(
    docs_df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, text: str = "text"
) -> DataFrame:
    """Add ``secrets``: the (kind, start, end) spans found in the full text, as end-exclusive code point offsets.

    Each rule's matches are leftmost-longest and non-overlapping; a match that is too short is dropped but still consumes
    its input. Spans from different rules may overlap. Spans are sorted by start, then by rule. A null or empty text has
    no spans. Replaces any existing ``secrets`` column, preserves all rows and does not shuffle.
    """
    spans = map_texts(
        _compile_scanner(tuple(rules)).scan,
        "array<struct<kind: string, start: long, end: long>>",
        text,
    )
    return docs_df.withColumn("secrets", spans)
