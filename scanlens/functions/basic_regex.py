"""Parser for page rule patterns: POSIX basic regular expressions with the usual GNU extensions.

Patterns are ASCII case-insensitive and never match across a line feed. Character classes are ASCII only.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass

_LAST_CODE_POINT = 0x10FFFF
_MAX_REPEATS = 32767
_MAX_NESTING = 40

# POSIX character classes, with each range given as its first and last character.
_NAMED_CLASSES = {
    "alnum": ["09", "AZ", "az"],
    "alpha": ["AZ", "az"],
    "blank": ["\t\t", "  "],
    "cntrl": ["\x00\x1f", "\x7f\x7f"],
    "digit": ["09"],
    "graph": ["!~"],
    "lower": ["az"],
    "print": [" ~"],
    "punct": ["!/", ":@", "[`", "{~"],
    "space": ["\t\r", "  "],
    "upper": ["AZ"],
    "xdigit": ["09", "AF", "af"],
}

_TOKEN = re.compile(
    r"\[\^?+\]?+(?:\[([:.=]).+?\1\]|[^\]])*+\]|\\\{.*?\\\}|\\.|.", re.DOTALL
)
_MEMBER = re.compile(r"\[:(.*?):\]|(\[[.=].+?[.=]\]|.)(?:-(\[\..+?\.\]|.))?", re.DOTALL)

Ranges = Iterable[tuple[int, int]]


def _complement(ranges: Ranges) -> list[tuple[int, int]]:
    gaps, start = [], 0
    for low, high in [*sorted(ranges), (_LAST_CODE_POINT + 1,) * 2]:
        if start < low:
            gaps.append((start, low - 1))
        start = max(start, high + 1)
    return gaps


@dataclass(frozen=True)
class Characters:
    """A character class defined by code point ``ranges``. ``literal`` is set if it was parsed from a literal."""

    ranges: tuple[tuple[int, int], ...]
    literal: str = ""

    @classmethod
    def of(
        cls, endpoints: Iterable[str], negated: bool = False, literal: str = ""
    ) -> "Characters":
        """Build a character class from range endpoints, covering both ASCII cases and excluding the line feed."""
        ranges = [(ord(first), ord(last)) for first, last in endpoints]
        letters = (
            code
            for low, high in ranges
            for code in range(max(low, 65), min(high, 122) + 1)
        )
        ranges += [(code ^ 32, code ^ 32) for code in letters if chr(code).isalpha()]
        return cls(
            tuple(
                _complement([*(ranges if negated else _complement(ranges)), (10, 10)])
            ),
            literal,
        )

    def __contains__(self, code: int) -> bool:
        return any(low <= code <= high for low, high in self.ranges)

    def overlaps(self, other: "Characters") -> bool:
        return any(
            low <= last and first <= high
            for low, high in self.ranges
            for first, last in other.ranges
        )


@dataclass(frozen=True)
class Anchor:
    """A zero-width assertion, such as ``^`` or ``\\<``."""

    token: str


@dataclass(frozen=True)
class BackReference:
    number: int


@dataclass(frozen=True)
class Group:
    """An alternation of branches, each a sequence of nodes. The whole pattern is group 0."""

    number: int
    branches: tuple[tuple["Node", ...], ...]


@dataclass(frozen=True)
class Repeat:
    """A quantified node. ``most`` is None if the repeat is unbounded."""

    item: "Node"
    least: int
    most: int | None


Node = Characters | Anchor | BackReference | Group | Repeat

ANY = Characters.of([], negated=True)
WORD, NOT_WORD = (
    Characters.of([*_NAMED_CLASSES["alnum"], "__"], negated)
    for negated in (False, True)
)
_SPECIAL = {
    ".": ANY,
    r"\w": WORD,
    r"\W": NOT_WORD,
    r"\s": Characters.of(_NAMED_CLASSES["space"]),
    r"\S": Characters.of(_NAMED_CLASSES["space"], negated=True),
    **{token: Anchor(token) for token in (r"\<", r"\>", r"\b", r"\B")},
}
_QUANTIFIER_BOUNDS = {"*": (0, None), r"\+": (1, None), r"\?": (0, 1)}


def _parse_bracket_character(member: str) -> str:
    if len(member) not in (1, 5):
        raise ValueError(f"{member} is not a single character")
    return member[len(member) // 2]


def _parse_bracket(token: str) -> Characters:
    negated, bounds = token.startswith("[^"), []
    for name, low, high in _MEMBER.findall(token[2 if negated else 1 : -1]):
        if not low and name not in _NAMED_CLASSES:
            raise ValueError(f"there is no class [:{name}:]")
        if high and _parse_bracket_character(high) < _parse_bracket_character(low):
            raise ValueError("a range runs backwards")
        bounds += (
            [_parse_bracket_character(low) + _parse_bracket_character(high or low)]
            if low
            else _NAMED_CLASSES[name]
        )
    return Characters.of(bounds, negated)


def _counts(token: str) -> tuple[int, int | None]:
    bounds = re.fullmatch(r"\\\{(?=[0-9,])([0-9]*)(,?)([0-9]*)\\\}", token)
    if (
        not bounds
        or not int(bounds[1] or 0) <= int(bounds[3] or _MAX_REPEATS) <= _MAX_REPEATS
    ):
        raise ValueError("a repeat count is malformed")
    max_count = bounds[3] if bounds[2] else bounds[1]
    return int(bounds[1] or 0), int(max_count) if max_count else None


def parts(root: Node) -> list[Node]:
    """Return a node and all its descendants in breadth-first order."""
    nodes, level = [], [root]
    for _ in range(_MAX_NESTING):
        nodes += level
        children = [
            item
            for node in level
            if isinstance(node, Group)
            for branch in node.branches
            for item in branch
        ]
        if not (
            level := children
            + [node.item for node in level if isinstance(node, Repeat)]
        ):
            return nodes
    raise ValueError(f"groups and repeats are nested over {_MAX_NESTING} deep")


def parse(pattern: str) -> Group:
    """Parse a pattern into a syntax tree. Raises ``ValueError`` if it is malformed."""
    if "\n" in pattern:
        raise ValueError("no line holds a line feed")
    tokens = [match[0] for match in _TOKEN.finditer(pattern)]
    branches = [[]]
    group_stack = []
    group_count = 0
    valid_backrefs = set()
    for token, next_token in zip(tokens, [*tokens[1:], None]):
        branch = branches[-1]
        if token == r"\(":
            group_count += 1
            group_stack.append((group_count, branches))
            branches = [[]]
        elif token == r"\)" and group_stack:
            inner_branches, (number, branches) = branches, group_stack.pop()
            branches[-1].append(Group(number, tuple(map(tuple, inner_branches))))
            valid_backrefs.add(f"\\{number}")
        elif token == r"\|":
            branches.append([])
        elif (
            (token in _QUANTIFIER_BOUNDS or token.startswith(r"\{"))
            and branch
            and branch[-1] != Anchor("^")
        ):
            branch[-1] = Repeat(
                branch[-1], *(_QUANTIFIER_BOUNDS.get(token) or _counts(token))
            )
        elif token in valid_backrefs:
            branch.append(BackReference(int(token[1])))
        elif re.match(r"\\[1-9){]|\\\Z|\[\Z", token):
            raise ValueError(f"{token} lacks what it belongs to")
        elif (token == "^" and not branch) or (
            token == "$" and next_token in (None, r"\)", r"\|")
        ):
            branch.append(Anchor(token))
        elif token in _SPECIAL or token.startswith("["):
            branch.append(_SPECIAL.get(token) or _parse_bracket(token))
        else:
            character = token[-1].lower() if token.isascii() else token[-1]
            branch.append(Characters.of([character * 2], literal=character))
    if group_stack:
        raise ValueError("a group is not closed")
    return Group(0, tuple(map(tuple, branches)))
