"""Compile patterns to finite automata that Spark runs over a line without recursion or backtracking.

A DFA needs one lookup per character, but may have exponentially many states. A position automaton (Glushkov, 1961)
grows only with the pattern: it uses one bit per pattern character and applies transitions one word of bits at a time.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import batched, product
from typing import NamedTuple

from scanlens.functions.basic_regex import WORD, Anchor, Characters, Group, Node, parts

_MAX_TRANSITIONS = 50_000
_MAX_POSITIONS = 16_000
_MAX_WORD_TRANSITIONS = 1000
_MAX_VISITS = 1_000_000
_CHARACTERS_PER_CHUNK = 4096
_ASCII = 128
_MATCH_STATE = -1
# Excludes the sign bit. The first two state bits stay set: a match may start anywhere, and one match is enough.
_BITS_PER_WORD = 63
_START_BIT, _MATCH_BIT = range(2)

# Anchor context on either side of a position in a line: line boundary, word character or other character.
_SIDES = _EDGE, _IN_WORD, _OTHER = range(3)
_ANCHORS = {
    "^": lambda before, after: before == _EDGE,
    "$": lambda before, after: after == _EDGE,
    r"\<": lambda before, after: before != _IN_WORD == after,
    r"\>": lambda before, after: before == _IN_WORD != after,
    r"\b": lambda before, after: (before == _IN_WORD) != (after == _IN_WORD),
    r"\B": lambda before, after: (before == _IN_WORD) == (after == _IN_WORD),
}


class TooManyStates(ValueError):
    """Raised when a pattern's transition table would be too large to send to every task."""


class Automaton(NamedTuple):
    """A DFA whose states are row offsets into ``moves``. The initial state is 0, and a negative state means a match.

    Equivalent characters share a transition table column. ``columns`` holds the column index of each ASCII character,
    followed by that of each non-ASCII code point range. ``starts`` holds the first code point of each range.
    """

    starts: list[int]
    columns: list[int]
    moves: list[int]


class PositionAutomaton(NamedTuple):
    """A bit-parallel NFA whose state has a bit set for each pattern position where a partial match ends.

    ``starts`` and ``columns`` are as in ``Automaton``. For each column, ``sides`` holds its anchor context and
    ``passes`` masks the bits it may set. ``contexts`` indexes ``moves`` by the anchor contexts of adjacent characters.
    A transition masks a ``word`` with ``bits``, then shifts the result or, if it is nonzero, sets the ``jump`` bits.
    """

    starts: list[int]
    columns: list[int]
    sides: list[int]
    passes: list[list[int]]
    contexts: list[int]
    moves: list[list[list[dict]]]


class _ThompsonNfa:
    """The NFA states and transitions for a pattern (Thompson, 1968). State 0 is the accepting state.

    By default, each optional repetition can be skipped individually, so earlier ones subsume later ones and the DFA
    stays small. With ``skip_to_end``, skipping one skips the rest, so each NFA state has few successors.
    """

    def __init__(self, pattern: Group, skip_to_end: bool = False):
        self._steps: list[list[tuple[Characters | Anchor | None, int]]] = [[]]
        self._skip_to_end, self._visits = skip_to_end, 0
        self._start = self._before(pattern, 0)
        edges = [
            (state, edge)
            for state, outgoing in enumerate(self._steps)
            for edge in outgoing
        ]
        # Character-consuming transitions keyed by source state, in pattern order.
        self.readers = {
            state: edge
            for state, edge in reversed(edges)
            if isinstance(edge[0], Characters)
        }

    def _add(self, *edges: tuple) -> int:
        if len(self._steps) >= _MAX_POSITIONS:
            raise TooManyStates
        self._steps.append(list(edges))
        return len(self._steps) - 1

    def _before_all(self, nodes: tuple[Node, ...], state: int) -> int:
        for node in reversed(nodes):
            state = self._before(node, state)
        return state

    def _before(self, node: Node, state: int) -> int:
        """Compile ``node`` into an NFA fragment ending at ``state``, and return its start state."""
        if isinstance(node, Characters | Anchor):
            return self._add((node, state))
        if isinstance(node, Group):
            return self._add(
                *((None, self._before_all(branch, state)) for branch in node.branches)
            )
        state = end_state = self._add((None, state))
        if node.most is None:
            self._steps[state].append((None, self._before(node.item, state)))
        for _ in range((node.most or node.least) - node.least):
            skip_target = end_state if self._skip_to_end else state
            state = self._add(
                (None, skip_target), (None, self._before(node.item, state))
            )
        return self._before_all((node.item,) * node.least, state)

    def _closure(self, stack: list[int], before: int, after: int) -> set[int]:
        """Return the epsilon closure of the states in ``stack`` for the given anchor context."""
        visited = set()
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                for label, target in self._steps[state]:
                    if label is None or (
                        isinstance(label, Anchor)
                        and _ANCHORS[label.token](before, after)
                    ):
                        stack.append(target)
        self._visits += len(visited)
        if self._visits > _MAX_VISITS:
            raise TooManyStates
        return visited

    def next_steps(
        self, active_states: frozenset[int], before: int, after: int
    ) -> dict[Characters, list[int]] | None:
        """Return the successors of the active and start states by character class, or None if the pattern matched."""
        closure = self._closure([self._start, *active_states], before, after)
        successors = {}
        for char_class, target in (
            self.readers[state] for state in closure if state in self.readers
        ):
            successors.setdefault(char_class, []).append(target)
        return None if 0 in closure else successors

    def successions(self, before: int, after: int) -> Iterator[tuple[int, int]]:
        """Yield the follow relation as (source bit, target bit) pairs. Bits for ``readers`` start at 2."""
        bit_by_state = {0: _MATCH_BIT} | {
            state: bit for bit, state in enumerate(self.readers, start=2)
        }
        target_by_bit = {_START_BIT: self._start} | {
            bit_by_state[state]: edge[1] for state, edge in self.readers.items()
        }
        yield from ((_START_BIT, _START_BIT), (_MATCH_BIT, _MATCH_BIT))
        for bit, target in target_by_bit.items():
            yield from (
                (bit, bit_by_state[state])
                for state in self._closure([target], before, after)
                if state in bit_by_state
            )


def _partition_alphabet(
    pattern: Group,
) -> tuple[list[int], list[int], list[tuple[int, frozenset[Characters]]]]:
    """Return ``starts``, ``columns`` (see ``Automaton``) and each column's anchor context and character classes."""
    char_classes = {
        WORD,
        *(node for node in parts(pattern) if isinstance(node, Characters)),
    }
    boundaries = sorted(
        {
            0,
            10,
            11,
            _ASCII,
            *(
                bound
                for chars in char_classes
                for low, high in chars.ranges
                for bound in (low, high + 1)
            ),
        }
    )
    signatures = [
        (
            _EDGE if code == 10 else _IN_WORD if code in WORD else _OTHER,
            frozenset(chars for chars in char_classes if code in chars),
        )
        for code in boundaries
    ]
    column_by_signature = {
        signature: column for column, signature in enumerate(dict.fromkeys(signatures))
    }
    starts = boundaries[boundaries.index(_ASCII) :]
    columns = [
        column_by_signature[signatures[bisect_right(boundaries, code) - 1]]
        for code in (*range(_ASCII), *starts)
    ]
    return starts, columns, list(column_by_signature)


def build_automaton(pattern: Group) -> Automaton:
    """Build the DFA for a pattern without back-references. Raises ``TooManyStates`` if it is too large."""
    nfa, (starts, columns, signatures) = _ThompsonNfa(pattern), _partition_alphabet(
        pattern
    )
    states, transitions = [(frozenset(), _EDGE)], []
    offsets = {states[0]: 0, None: _MATCH_STATE}
    for active_states, before in states:
        successors = [nfa.next_steps(active_states, before, after) for after in _SIDES]
        for side, matching_classes in signatures:
            state = None
            if successors[side] is not None:
                state = (
                    frozenset(
                        target
                        for char_class in matching_classes
                        for target in successors[side].get(char_class, ())
                    ),
                    side,
                )
            if state not in offsets:
                offsets[state] = len(states) * len(signatures)
                states.append(state)
            transitions.append(offsets[state])
        if len(transitions) > _MAX_TRANSITIONS:
            raise TooManyStates
    return Automaton(starts, columns, transitions)


def _mask(bits: Iterable[int]) -> int:
    return sum(1 << bit for bit in bits)


def _group_by_key(pairs: Iterable[tuple]) -> dict:
    groups = {}
    for key, value in pairs:
        groups.setdefault(key, []).append(value)
    return groups


def _word_transitions(
    follow_pairs: Iterable[tuple[int, int]], num_words: int
) -> list[list[dict]]:
    """Return the incoming transitions for each word of the state bitset.

    Bits with the same shift distance, as in a bounded repetition, share one shift. Remaining bits with the same
    successors, as at the end of a gap, share one jump.
    """
    transitions = [[] for _ in range(num_words)]
    pairs_by_words = _group_by_key(
        tuple(zip(divmod(bit, _BITS_PER_WORD), divmod(next_bit, _BITS_PER_WORD)))
        for bit, next_bit in sorted(follow_pairs)
    )
    for (source_word, target_word), pairs in pairs_by_words.items():
        bits_by_distance = _group_by_key(
            (next_bit - bit, bit) for bit, next_bit in pairs
        )
        shift_groups = {
            distance: bits
            for distance, bits in bits_by_distance.items()
            if len(bits) > 2
        }
        successors = _group_by_key(
            (bit, next_bit)
            for bit, next_bit in pairs
            if next_bit - bit not in shift_groups
        )
        jump_groups = _group_by_key(
            (_mask(next_bits), bit) for bit, next_bits in successors.items()
        )
        transitions[target_word] += [
            {"word": source_word, "bits": _mask(bits), "shift": shift}
            for shift, bits in shift_groups.items()
        ]
        transitions[target_word] += [
            {"word": source_word, "bits": _mask(bits), "jump": jump}
            for jump, bits in jump_groups.items()
        ]
    if sum(map(len, transitions)) > _MAX_WORD_TRANSITIONS:
        raise TooManyStates
    return transitions


def build_position_automaton(pattern: Group) -> PositionAutomaton:
    """Build the position automaton for a pattern without back-references. Raises ``TooManyStates`` if too large."""
    nfa, (starts, columns, signatures) = _ThompsonNfa(
        pattern, skip_to_end=True
    ), _partition_alphabet(pattern)
    char_classes = [None, None, *(char_class for char_class, _ in nfa.readers.values())]
    classes_by_word = list(batched(char_classes, _BITS_PER_WORD))
    if len(signatures) * len(classes_by_word) > _MAX_TRANSITIONS:
        raise TooManyStates
    char_masks = [
        [
            _mask(
                bit
                for bit, char_class in enumerate(word)
                if char_class is None or char_class in matching_classes
            )
            for word in classes_by_word
        ]
        for _, matching_classes in signatures
    ]
    anchors = {node.token for node in parts(pattern) if isinstance(node, Anchor)}
    anchors_by_context = {
        context: frozenset(anchor for anchor in anchors if _ANCHORS[anchor](*context))
        for context in product(_SIDES, _SIDES)
    }
    context_by_anchors = {
        matching_anchors: context
        for context, matching_anchors in anchors_by_context.items()
    }
    transitions = [
        _word_transitions(nfa.successions(*context), len(classes_by_word))
        for context in context_by_anchors.values()
    ]
    context_indices = [
        list(context_by_anchors).index(matching_anchors)
        for matching_anchors in anchors_by_context.values()
    ]
    return PositionAutomaton(
        starts,
        columns,
        [side for side, _ in signatures],
        char_masks,
        context_indices,
        transitions,
    )


def _column_index_sql(automaton: str) -> str:
    """Return SQL for the transition table column index of the character ``letter``."""
    range_index = f"{_ASCII - 1} + size(filter({automaton}.starts, start -> start <= ascii(letter)))"
    return f"{automaton}.columns[IF(octet_length(letter) = 1, least(ascii(letter), {_ASCII}), {range_index})]"


def _run_automaton_sql(
    line: str, initial_state: str, next_state: str, match_template: str
) -> str:
    """Return SQL that runs an automaton over a line. ``next_state`` is an expression over ``state`` and ``letter``.

    The line is split into characters one chunk at a time, and the remaining chunks are skipped after a match.
    """
    char_step = (
        f"(state, letter) -> IF({match_template.format('state')}, state, {next_state})"
    )
    state_after_chunk = f"aggregate(split(block, ''), reached, {char_step})"
    chunks = (
        rf"regexp_extract_all({line} || '\n', '(?s).{{1,{_CHARACTERS_PER_CHUNK}}}+', 0)"
    )
    chunk_step = f"(reached, block) -> IF({match_template.format('reached')}, reached, {state_after_chunk})"
    return match_template.format(f"aggregate({chunks}, {initial_state}, {chunk_step})")


def accepts(line: str, automaton: str) -> str:
    """Return a SQL predicate for whether an ``Automaton`` struct finds a match in a line with no trailing newline."""
    return _run_automaton_sql(
        line,
        "0",
        f"{automaton}.moves[state + {_column_index_sql(automaton)}]",
        "{} < 0",
    )


def positions_accept(line: str, automaton: str) -> str:
    """Return the equivalent of the ``accepts`` predicate for a ``PositionAutomaton``."""
    active_bits = "(state.words[move.word] & move.bits)"
    side = f"{automaton}.sides[own_column]"
    target_bits = f"""CASE
        WHEN {active_bits} = 0 THEN 0L
        WHEN move.jump IS NOT NULL THEN move.jump
        WHEN move.shift < 0 THEN shiftright({active_bits}, -move.shift)
        ELSE shiftleft({active_bits}, move.shift)
    END"""
    next_words = f"""transform({automaton}.moves[{automaton}.contexts[{len(_SIDES)} * state.side + {side}]],
        (filling, word_no) -> aggregate(filling, 0L, (filled, move) -> filled | {target_bits})
            & {automaton}.passes[own_column][word_no])"""
    next_state = f"transform(array({_column_index_sql(automaton)}), own_column -> struct({side} AS side, {next_words} AS words))[0]"
    initial_words = f"transform({automaton}.passes[0], (unused, word_no) -> IF(word_no = 0, {1 << _START_BIT}L, 0L))"
    initial_state = f"struct({_EDGE} AS side, {initial_words} AS words)"
    return _run_automaton_sql(
        line, initial_state, next_state, f"({{}}.words[0] & {1 << _MATCH_BIT}) > 0"
    )
