"""Select a safe matching strategy for each page pattern, once, when its rule is loaded.

Pages are untrusted input from the scanned hosts, and a minified page can be a single multi-megabyte line. Spark's
regex engine is fast, but it recurses on every repetition of a group and is prone to catastrophic backtracking. It is
used only if a pattern's recursion depth and work per character are bounded. Any other pattern runs as a deterministic
automaton (DFA) or, if that would be too large, as a position automaton.

Automata cannot match backreferences. Such a pattern is accepted if it needs no deep recursion and at most quadratic
time in the line length. Patterns with no safe strategy are rejected, so no page can hang or crash a job.
"""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from contextlib import suppress
from functools import lru_cache
from itertools import groupby, takewhile
from math import inf, log2
from typing import NamedTuple

from scanlens.functions.automaton import (
    Automaton,
    PositionAutomaton,
    TooManyStates,
    build_automaton,
    build_position_automaton,
)
from scanlens.functions.basic_regex import (
    ANY,
    NOT_WORD,
    Anchor,
    BackReference,
    Characters,
    Group,
    Node,
    Repeat,
    parse,
    parts,
)

AUTOMATON_TYPE = "struct<starts: array<int>, columns: array<int>, moves: array<int>>"
POSITIONS_TYPE = (
    "struct<starts: array<int>, columns: array<int>, sides: array<int>, passes: array<array<bigint>>, "
    "contexts: array<int>, moves: array<array<array<struct<word: int, bits: bigint, shift: int, jump: bigint>>>>>"
)
MATCHER_TYPE = (
    "struct<literals: array<string>, regex: string, refers_back: boolean, "
    f"automaton: {AUTOMATON_TYPE}, positions: {POSITIONS_TYPE}>"
)

# Regex cost limits: recursion depth, and log2 of the steps per start position.
_MAX_DEPTH = 1000
_CHEAP_WORK, _MAX_WORK = 9, 16

_GAP = Repeat(ANY, 0, None)
_JAVA_ANCHORS = {
    r"\<": r"(?<!\w)(?=\w)",
    r"\>": r"(?<=\w)(?!\w)",
    r"\b": r"(?:(?<!\w)(?=\w)|(?<=\w)(?!\w))",
    r"\B": r"(?:(?<=\w)(?=\w)|(?<!\w)(?!\w))",
}
# A trailing line feed does not start a new line.
_WITHIN_LINES = r"(?!(?<=\n)\z)"


class Matcher(NamedTuple):
    """A compiled pattern. As a prefilter, a line must contain one of the lowercase ``literals``.

    One of ``regex``, ``automaton`` and ``positions`` then performs the full match.
    If ``refers_back`` is set, the regex has backreferences and expects ASCII-lowercased input.
    """

    literals: list[str]
    regex: str | None = None
    refers_back: bool = False
    automaton: Automaton | None = None
    positions: PositionAutomaton | None = None

    def as_dict(self) -> dict:
        return {
            name: value._asdict() if isinstance(value, tuple) else value
            for name, value in self._asdict().items()
        }


class _Cost(NamedTuple):
    """Estimated cost of a subpattern: match length bounds, binary backtracking ``choices`` and recursion depth."""

    shortest: float = 0
    longest: float = 0
    choices: float = 0
    depth: float = 0

    def within(self, max_work: float) -> bool:
        return (
            self.depth <= _MAX_DEPTH
            and self.choices + log2(self.longest + 1) <= max_work
        )


def _estimate_cost(*nodes: Node) -> _Cost:
    if len(nodes) != 1:
        return _Cost(*map(sum, zip(*map(_estimate_cost, nodes))))
    match nodes[0]:
        case Characters(_, literal):
            return _Cost(1, 1, 0, not literal)
        case Group(_, branches):
            shortest, longest, choices, depth = zip(
                *(_estimate_cost(*branch) for branch in branches)
            )
            return _Cost(
                min(shortest),
                max(longest),
                max(choices) + log2(len(branches)),
                max(depth) + 4,
            )
        case Repeat(item, lower, upper):
            cost = _estimate_cost(item)
            # Java stops repeating after a zero-length match, even if more repetitions are required.
            if upper is None or (upper > 1 and not cost.shortest):
                return _Cost(lower * cost.shortest, inf, inf, inf)
            # Fixed-count repeats of a single character are iterative rather than recursive.
            nesting = upper - lower if isinstance(item, Characters) else upper
            choices = log2(upper - lower + 1) + max(upper, 1) * cost.choices
            return _Cost(
                lower * cost.shortest,
                max(upper, 1) * cost.longest,
                choices,
                (nesting + 1) * (cost.depth + 1),
            )
    return _Cost(depth=4)


def _to_java_regex(*nodes: Node) -> str:
    def render(node: Node) -> str:
        match node:
            case Characters(ranges, literal):
                char_class = (
                    "".join(f"\\x{{{low:x}}}-\\x{{{high:x}}}" for low, high in ranges)
                    or r"^\s\S"
                )
                return re.escape(literal) or ("." if node == ANY else f"[{char_class}]")
            case Anchor(token):
                return _JAVA_ANCHORS.get(token, token)
            case BackReference(number):
                return f"(?:\\{number})"
            case Group(number, branches):
                return f"({'' if number else '?:'}{'|'.join(_to_java_regex(*branch) for branch in branches)})"
        atom = (
            render(node.item)
            if isinstance(node.item, Characters)
            else f"(?:{render(node.item)})"
        )
        return f"{atom}{{{node.least},{'' if node.most is None else node.most}}}"

    return "".join(map(render, nodes))


def first_occurrence(regex: str) -> str:
    """Wrap ``regex`` in an atomic group that skips to its first match and prevents backtracking."""
    return f"(?>.*?{regex})"


def _linear_regex(branch: Sequence[Node], max_work: float) -> str | None:
    """Return a regex for ``branch`` that takes at most 2 ** ``max_work`` steps per character, or None."""
    # Reducing a leading or trailing repeat to its minimum count does not change whether a line matches.
    trimmed = [
        (
            Repeat(node.item, node.least, node.least)
            if isinstance(node, Repeat) and i in (0, len(branch) - 1)
            else node
        )
        for i, node in enumerate(branch)
    ]
    *leading, last = [
        list(segment)
        for is_gap, segment in groupby(trimmed, lambda n: n == _GAP)
        if not is_gap
    ] or [[]]
    costs = [_estimate_cost(*segment) for segment in (*leading, last)]
    # The leftmost match is only guaranteed to end first for fixed-length segments.
    if not all(cost.within(max_work) for cost in costs) or any(
        cost.shortest < cost.longest for cost in costs[:-1]
    ):
        return None
    if not leading:
        return _to_java_regex(*last)
    atomic_prefix = "".join(
        first_occurrence(_to_java_regex(*segment)) for segment in leading
    )
    return (
        f"^{atomic_prefix}.*?{_to_java_regex(*last)}"
        if len(leading) <= _MAX_DEPTH
        else None
    )


def _flatten_branch(branch: Sequence[Node]) -> Iterator[Node]:
    for node in branch:
        yield from (
            _flatten_branch(node.branches[0])
            if isinstance(node, Group) and len(node.branches) == 1
            else [node]
        )


def _required_literals(group: Group) -> list[str]:
    """Extract the longest available literals such that every match contains one. Lowercasing leaves them unchanged."""

    def is_case_stable(node: Node) -> bool:
        literal = getattr(node, "literal", "")
        return bool(literal) and (
            literal.isascii() or unicodedata.category(literal) in ("Ll", "Lo")
        )

    def extract_literals(branch: Sequence[Node]) -> list[str]:
        nodes = list(_flatten_branch(branch))
        candidates = [
            ["".join(node.literal for node in run)]
            for stable, run in groupby(nodes, is_case_stable)
            if stable
        ]
        candidates += [
            _required_literals(node) for node in nodes if isinstance(node, Group)
        ]
        candidates += [
            extract_literals([node.item])
            for node in nodes
            if isinstance(node, Repeat) and node.least
        ]
        return max(
            candidates, key=lambda candidate: min(map(len, candidate)), default=[""]
        )

    literals = sorted(
        {literal for branch in group.branches for literal in extract_literals(branch)}
    )
    return literals if literals[0] else [""]


def _is_iterative_repeat(repeat: Repeat) -> bool:
    """Check if Java runs a repeat without recursion: an unbounded single character, or a fixed-width subpattern."""

    def is_fixed_width(node: Node) -> bool:
        if isinstance(node, Characters):
            return all(high <= 0xFFFF for _, high in node.ranges)
        return isinstance(node, BackReference) or (
            isinstance(node, Group) and len(node.branches) == 1
        )

    return (repeat.most is None and isinstance(repeat.item, Characters)) or all(
        map(is_fixed_width, parts(repeat.item))
    )


def _terminates_run(node: Node, repeated: Node) -> bool:
    """Check if ``node`` always terminates a run of the ``repeated`` character."""
    if not isinstance(repeated, Characters):
        return False
    if isinstance(node, Anchor):
        return node.token in "^$" or (
            node.token != r"\B" and not repeated.overlaps(NOT_WORD)
        )
    if isinstance(node, Repeat):
        return node.least > 0 and _terminates_run(node.item, repeated)
    return isinstance(node, Characters) and not node.overlaps(repeated)


def _complexity_degree(branch: Sequence[Node], referenced_ids: set[int]) -> float:
    """Return k such that matching ``branch`` takes O(n ** k) time for a line of length n.

    ``referenced_ids`` contains the ids of the nodes in backreferenced groups. Trying every start position adds one
    degree. An unbounded repeat adds none if it has only one possible end and can be entered only at its beginning.
    Otherwise it adds one, and another if a backreference then compares each possible capture with the text.
    """
    nodes = list(_flatten_branch(branch))
    degree = nodes[:1] != [Anchor("^")]
    for i, node in enumerate(nodes):
        runs = [n for n in parts(node) if isinstance(n, Repeat) and n.most is None]
        if runs != [node]:
            bounds = [n.most for n in parts(node) if isinstance(n, Repeat) and n.most]
            degree += (
                inf
                if runs and max(bounds, default=1) > 1
                else sum(1 + (id(run) in referenced_ids) for run in runs)
            )
        elif all(
            _terminates_run(next_node, node.item) for next_node in nodes[i + 1 : i + 2]
        ):
            fixed_prefix = takewhile(
                lambda n: isinstance(n, Characters | Anchor), reversed(nodes[:i])
            )
            is_delimited = any(
                _terminates_run(prev_node, node.item)
                for prev_node in (*nodes[:i][-1:], *fixed_prefix)
            )
            degree += not is_delimited and node is not nodes[-1]
        else:
            degree += 1 + (id(node) in referenced_ids)
    return degree


def _without_loops(node: Node) -> Node:
    """Reduce unbounded iterative repeats to one iteration and backreferences to one character, for cost estimation."""
    if isinstance(node, Group):
        return Group(
            node.number,
            tuple(tuple(map(_without_loops, branch)) for branch in node.branches),
        )
    if isinstance(node, Repeat):
        item = _without_loops(node.item)
        return (
            item
            if node.most is None and _is_iterative_repeat(node)
            else Repeat(item, node.least, node.most)
        )
    return ANY if isinstance(node, BackReference) else node


def _backreference_regex(pattern: Group, group_numbers: set[int]) -> str:
    base_cost = _estimate_cost(_without_loops(pattern))
    if not (base_cost.within(_MAX_WORK) and base_cost.choices <= _CHEAP_WORK):
        raise ValueError(
            "beside a back-reference, only a single character or fixed text can be repeated that often"
        )
    referenced_groups = (
        node
        for node in parts(pattern)
        if isinstance(node, Group) and node.number in group_numbers
    )
    referenced_ids = {id(node) for group in referenced_groups for node in parts(group)}
    if any(
        _complexity_degree(branch, referenced_ids) > 2 for branch in pattern.branches
    ):
        raise ValueError(
            "beside a back-reference, its repeats would take too long; end them clearly, as in <b>[^<]*<"
        )
    return f"(?md){_to_java_regex(pattern)}{_WITHIN_LINES}"


@lru_cache(maxsize=1024)
def matcher(pattern: str) -> Matcher:
    """Compile a basic regular expression. Raises ``ValueError`` if it is malformed or cannot be matched safely."""
    parsed = parse(pattern)
    backrefs = {
        node.number for node in parts(parsed) if isinstance(node, BackReference)
    }
    if any(
        isinstance(node, Characters) and len(node.ranges) > _MAX_DEPTH
        for node in parts(parsed)
    ):
        raise ValueError(f"a bracket has over {_MAX_DEPTH} separate ranges")
    literals = _required_literals(parsed)
    if backrefs:
        return Matcher(
            literals, _backreference_regex(parsed, backrefs), refers_back=True
        )

    def try_regex_matcher(max_work: float) -> Matcher | None:
        branches = [_linear_regex(branch, max_work) for branch in parsed.branches]
        return (
            None
            if None in branches
            else Matcher(literals, f"(?imd)(?:{'|'.join(branches)}){_WITHIN_LINES}")
        )

    with suppress(TooManyStates):
        return try_regex_matcher(_CHEAP_WORK) or Matcher(
            literals, automaton=build_automaton(parsed)
        )
    with suppress(TooManyStates):
        return try_regex_matcher(_MAX_WORK) or Matcher(
            literals, positions=build_position_automaton(parsed)
        )
    raise ValueError(
        "it is too large with its repeats written out; use smaller counts or several rules"
    )
