"""Extract the trigrams that a text must contain to match a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Each subexpression either
matches a small set of exact strings or propagates the trigram requirements of its children.
Trigrams are lowercase printable ASCII. Unsupported constructs add no constraints.
"""

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as codes
from re import _parser as parser
from typing import NamedTuple

_MAX_EXACT_STRINGS = 32
_PRINTABLE = range(0x20, 0x7F)
_REPEAT_OPCODES = (codes.MAX_REPEAT, codes.MIN_REPEAT, codes.POSSESSIVE_REPEAT)
# Java's nested classes, class intersections and octal escapes, which Python parses differently.
_JAVA_ONLY_SYNTAX = re.compile(r"\[[^\]]*\[|&&|\\0")


@dataclass(frozen=True)
class Query:
    """An AND or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    parts: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *({p} if isinstance(p, str) else p.trigrams() for p in self.parts)
        )


MATCH_ALL = Query(True, ())


class _RegexInfo(NamedTuple):
    """The exact strings a subexpression can match or, if unknown, a query its matches satisfy."""

    strings: frozenset[str] | None = None
    required: Query = MATCH_ALL

    def query(self) -> Query:
        if self.strings is None:
            return self.required
        minimal_strings = sorted(
            s
            for s in self.strings
            if not any(other in s for other in self.strings - {s})
        )
        return _any_of(
            _all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in minimal_strings
        )


_UNKNOWN = _RegexInfo()
_NOTHING = _RegexInfo(frozenset([""]))


def build_trigram_query(pattern: str) -> Query:
    """Return the trigram query for a pattern, or ``MATCH_ALL`` if no trigram is required."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            return _analyse_sequence(parser.parse(pattern.encode())).query()
    except (re.error, Warning):
        return MATCH_ALL


def _all_of(parts: Iterable[Query | str]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    )


def _any_of(parts: Iterable[Query]) -> Query:
    alternatives = tuple(dict.fromkeys(parts))
    return MATCH_ALL if MATCH_ALL in alternatives else Query(False, alternatives)


def _analyse_sequence(nodes: Iterable[tuple]) -> _RegexInfo:
    clauses, current = [], _NOTHING
    for info in (_node(*node) for node in nodes):
        if (
            info.strings
            and len(current.strings) * len(info.strings) <= _MAX_EXACT_STRINGS
        ):
            current = _RegexInfo(
                frozenset(
                    prefix + suffix
                    for prefix in current.strings
                    for suffix in info.strings
                )
            )
        else:
            clauses += [current.query(), info.required]
            current = info if info.strings else _NOTHING
    return (
        _RegexInfo(None, _all_of([*clauses, current.query()])) if clauses else current
    )


def _merge_alternatives(alternatives: list[_RegexInfo]) -> _RegexInfo:
    if all(info.strings for info in alternatives):
        strings = frozenset().union(*(info.strings for info in alternatives))
        if len(strings) <= _MAX_EXACT_STRINGS:
            return _RegexInfo(strings)
    return _RegexInfo(None, _any_of(info.query() for info in alternatives))


def _node(opcode: int, argument) -> _RegexInfo:
    if opcode is codes.LITERAL:
        return (
            _RegexInfo(frozenset(chr(argument).lower()))
            if argument in _PRINTABLE
            else _UNKNOWN
        )
    if opcode is codes.RANGE:
        return _merge_alternatives(
            [_node(codes.LITERAL, byte) for byte in range(argument[0], argument[1] + 1)]
        )
    if opcode is codes.IN:
        return _merge_alternatives([_node(*member) for member in argument])
    if opcode is codes.BRANCH:
        return _merge_alternatives(
            [_analyse_sequence(branch) for branch in argument[1]]
        )
    if opcode is codes.SUBPATTERN:
        return _analyse_sequence(argument[-1])
    if opcode in (codes.AT, codes.ASSERT, codes.ASSERT_NOT):
        return _NOTHING
    if opcode in _REPEAT_OPCODES:
        min_repeats, max_repeats, body = argument
        if min_repeats == 0:
            return (
                _merge_alternatives([_NOTHING, _analyse_sequence(body)])
                if max_repeats == 1
                else _UNKNOWN
            )
        prefix = _analyse_sequence(list(body) * min(min_repeats, 3))
        return (
            prefix
            if min_repeats == max_repeats <= 3
            else _RegexInfo(None, prefix.query())
        )
    return _UNKNOWN
