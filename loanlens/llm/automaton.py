"""Compile byte-level regular expressions into a single minimal deterministic finite automaton (DFA).

Patterns are parsed by Python's ``re`` and converted to a position (Glushkov) NFA, with state sets stored as bitmasks.
Subset construction converts the NFA to a DFA, and partition refinement merges equivalent states.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_
from re import _compiler, _parser
from typing import NamedTuple

import numpy as np

MAX_STATES = 200_000
MAX_PATTERNS = 63
LANE_BYTES = 512
# This byte never occurs in UTF-8 and no pattern matches it, so it can delimit texts within a single scan.
SEPARATOR = b"\xff"


class Automaton(NamedTuple):
    """DFA with start state 0 and next state ``transitions[state, classes[byte]]``. ``accepts`` has a bit per pattern."""

    classes: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray

    def step(self, state: int, byte: int) -> int:
        """Return the next state after consuming one byte."""
        return self.transitions.item(state, self.classes.item(byte))

    def is_dead(self, state: int) -> bool:
        """Check whether this is a dead state, from which no input can lead to a match."""
        return not self.accepts[state] and (self.transitions[state] == state).all()

    def run(self, data: bytes) -> np.ndarray:
        """Return the state after each input byte.

        The input is split into lanes and scanned in a vectorised pass, each lane speculatively from the start state.
        Each lane is then rescanned from the previous lane's actual end state until the two runs converge.
        """
        padded = np.frombuffer(data + SEPARATOR * (-len(data) % LANE_BYTES), np.uint8)
        classes_by_position = np.ascontiguousarray(
            self.classes[padded].reshape(-1, LANE_BYTES).T
        )
        lane_states = np.zeros((LANE_BYTES + 1, classes_by_position.shape[1]), np.int32)
        for position, classes in enumerate(classes_by_position):
            self.transitions.take(
                lane_states[position] * self.transitions.shape[1] + classes,
                out=lane_states[position + 1],
            )
        states = lane_states[1:].T.ravel()[: len(data)]
        for start in range(LANE_BYTES, len(data), LANE_BYTES):
            for position in range(start, min(start + LANE_BYTES, len(data))):
                state = self.step(states.item(position - 1), data[position])
                if state == states.item(position):
                    break
                states[position] = state
        return states


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        yield (highest_bit := mask.bit_length() - 1)
        mask ^= 1 << highest_bit


class _Fragment(NamedTuple):
    """A subpattern's first and last position sets, and whether it matches the empty string."""

    first: int = 0
    last: int = 0
    optional: bool = True


class _PositionAutomaton:
    """Glushkov NFA storing each position's matching bytes and follow set. Position 0 is the shared start state."""

    def __init__(self, backwards: bool):
        self.direction = -1 if backwards else 1
        self.matched, self.follows = [b""], [0]

    def link(self, sources: int, targets: int) -> None:
        for position in _iter_set_bits(sources):
            self.follows[position] |= targets

    def chain(self, left: _Fragment, right: _Fragment) -> _Fragment:
        self.link(left.last, right.first)
        first = left.first | right.first * left.optional
        last = right.last | left.last * right.optional
        return _Fragment(first, last, left.optional and right.optional)

    def sequence(self, nodes: _parser.SubPattern, flags: int) -> _Fragment:
        return reduce(
            self.chain,
            (self.node(*node, flags) for node in nodes.data[:: self.direction]),
            _Fragment(),
        )

    def node(self, opcode, value, flags: int) -> _Fragment:
        if opcode in (_parser.LITERAL, _parser.NOT_LITERAL, _parser.IN, _parser.ANY):
            byte_regex = _compiler.compile(
                _parser.SubPattern(_parser.State(), [(opcode, value)]), flags
            )
            self.matched.append(
                b"".join(byte_regex.findall(bytes(range(SEPARATOR[0]))))
            )
            self.follows.append(0)
            return _Fragment(
                position_mask := 1 << len(self.follows) - 1, position_mask, False
            )
        if opcode is _parser.SUBPATTERN:
            _, added_flags, removed_flags, nodes = value
            return self.sequence(nodes, (flags | added_flags) & ~removed_flags)
        if opcode is _parser.BRANCH:
            branches = [self.sequence(nodes, flags) for nodes in value[1]]
            return _Fragment(*(reduce(or_, field) for field in zip(*branches)))
        if opcode is _parser.MAX_REPEAT:
            min_count, max_count, nodes = value
            copies = [
                self.sequence(nodes, flags)
                for _ in range(
                    max(min_count, 1) if max_count == _parser.MAXREPEAT else max_count
                )
            ]
            if max_count == _parser.MAXREPEAT:
                self.link(copies[-1].last, copies[-1].first)
            tail = _Fragment()
            for fragment in reversed(copies[min_count:]):
                tail = self.chain(fragment, tail)._replace(optional=True)
            return reduce(self.chain, [*copies[:min_count], tail])
        raise ValueError(f"a finite automaton cannot express {str(opcode).lower()}")


def _minimise_dfa(
    classes: np.ndarray, transitions: np.ndarray, accepts: np.ndarray
) -> Automaton:
    blocks, num_blocks = accepts, 0
    while True:
        block_ids = {}
        signatures = np.column_stack([blocks, blocks[transitions]])
        blocks = np.array(
            [block_ids.setdefault(row.tobytes(), len(block_ids)) for row in signatures],
            np.int32,
        )
        if len(block_ids) == num_blocks:
            representatives = np.unique(blocks, return_index=True)[1]
            return Automaton(
                classes, blocks[transitions[representatives]], accepts[representatives]
            )
        num_blocks = len(block_ids)


def compile_patterns(
    patterns: Sequence[str], anywhere: bool, backwards: bool = False
) -> Automaton:
    """Compile patterns into one DFA that accepts at each match end, anchored at the first byte unless ``anywhere``.

    With ``backwards``, the DFA reads text from right to left. Patterns match UTF-8 bytes and support character classes,
    groups, alternation, greedy quantifiers and ``(?i)``. Anchors, lookarounds and backreferences raise ``ValueError``.
    """
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"one automaton takes at most {MAX_PATTERNS} patterns")
    nfa = _PositionAutomaton(backwards)
    final_masks = []
    for pattern in patterns:
        parsed = _parser.parse(pattern.encode())
        fragment = nfa.sequence(parsed, parsed.state.flags)
        if fragment.optional:
            raise ValueError(f"{pattern!r} matches the empty text")
        nfa.link(1, fragment.first)
        final_masks.append(fragment.last)

    masks_by_byte = [
        sum(1 << pos for pos, matched in enumerate(nfa.matched) if byte in matched)
        for byte in range(256)
    ]
    alphabet = list(dict.fromkeys(masks_by_byte))
    subsets, state_ids, transitions = [1], {1: 0}, []
    for subset in subsets:
        reachable = reduce(
            or_, (nfa.follows[position] for position in _iter_set_bits(subset)), 0
        )
        targets = [reachable & symbol | anywhere for symbol in alphabet]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"the patterns need more than {MAX_STATES} states; replace counted repeats by open ones"
            )
        transitions.append([state_ids[target] for target in targets])
    accepts = [
        sum(1 << index for index, mask in enumerate(final_masks) if subset & mask)
        for subset in subsets
    ]
    classes = np.array([alphabet.index(symbol) for symbol in masks_by_byte], np.uint8)
    return _minimise_dfa(classes, np.array(transitions), np.array(accepts, np.int64))
