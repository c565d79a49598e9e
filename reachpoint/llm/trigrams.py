"""Build trigram posting lists and compile regular expressions to Boolean trigram queries.

Every text that matches a regex also satisfies its trigram query, so only those candidate texts need
to be searched (Cox, "Regular Expression Matching with a Trigram Index", 2012). A trigram is three
bytes of ASCII-lowercased UTF-8, packed into an integer.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from re import _constants as op
from re import _parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reachpoint.llm.texts import concat_utf8

# A subexpression is expanded to its exact matches as long as there are at most this many.
_MAX_EXACT_STRINGS = 64
_TRIGRAM_SPACE_SIZE = 2**24


class Query(NamedTuple):
    """An AND or OR of `parts`, which are trigrams and subqueries."""

    needs_all: bool
    parts: tuple

    def evaluate[T](
        self,
        get_postings: Callable[[int], T],
        intersect: Callable[[T, T], T],
        union: Callable[[T, T], T],
    ) -> T:
        """Combine the trigrams' posting lists, using `intersect` for AND and `union` for OR."""
        results = (
            (
                get_postings(part)
                if isinstance(part, int)
                else part.evaluate(get_postings, intersect, union)
            )
            for part in self.parts
        )
        return reduce(intersect if self.needs_all else union, results)

    def trigrams(self) -> set[int]:
        return (
            self.evaluate(lambda trigram: {trigram}, set.union, set.union)
            if self.parts
            else set()
        )


MATCH_ALL = Query(True, ())


def trigram_query(pattern: str) -> Query:
    """Return the query a text must satisfy to match `pattern` under `re.ASCII`.

    The result is `MATCH_ALL` if the pattern requires no trigrams.
    """
    return _as_query(_analyze_sequence(_parser.parse(pattern, re.ASCII)))


def build_postings(
    texts: pa.Array, subset: Iterable[int] | None = None
) -> dict[int, np.ndarray]:
    """Map each trigram, or only those in `subset`, to the sorted indices of texts containing it."""
    raw, offsets = concat_utf8(pc.ascii_lower(texts))
    codes = raw[:-2].astype(np.int32) << 16 | raw[1:-1].astype(np.int32) << 8 | raw[2:]
    positions = (
        np.arange(len(codes))
        if subset is None
        else np.flatnonzero(_build_membership_table(subset)[codes])
    )
    rows = np.searchsorted(offsets, positions, "right") - 1
    pairs = np.unique(codes[positions].astype(np.int64) * len(texts) + rows)
    trigrams, rows = np.divmod(pairs, len(texts))
    group_starts = np.flatnonzero(np.diff(trigrams, prepend=-1))
    return dict(zip(trigrams[group_starts].tolist(), np.split(rows, group_starts[1:])))


def _build_membership_table(trigrams: Iterable[int]) -> np.ndarray:
    table = np.zeros(_TRIGRAM_SPACE_SIZE, bool)
    table[list(trigrams)] = True
    return table


def _analyze_sequence(nodes: Iterable[tuple]) -> set[bytes] | Query:
    """Return the exact set of strings a node sequence matches if it is small, otherwise a query."""
    required, exact_strings = [], {b""}
    for part in (part for node in nodes for part in _parts(*node)):
        if isinstance(part, Query):
            required += [_as_query(exact_strings), part]
            exact_strings = {b""}
        elif len(exact_strings) * len(part) > _MAX_EXACT_STRINGS:
            required.append(_as_query(exact_strings))
            exact_strings = part
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
    return _all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def _parts(opcode: int, argument) -> Iterator[set[bytes] | Query]:
    """Yield a node's string sets and queries, skipping zero-width anchors and lookarounds."""
    match opcode:
        case op.LITERAL:
            yield _analyze_char_class([(opcode, argument)])
        case op.IN:
            yield _analyze_char_class(argument)
        case op.SUBPATTERN:
            yield from (part for node in argument[-1] for part in _parts(*node))
        case op.BRANCH:
            yield _any_of([_analyze_sequence(branch) for branch in argument[1]])
        case op.MAX_REPEAT | op.MIN_REPEAT | op.POSSESSIVE_REPEAT:
            min_repeats = argument[0]
            max_repeats = argument[1]
            body = _analyze_sequence(argument[2])
            n_unrolled = min(min_repeats, 3)
            yield from [body] * n_unrolled
            if max_repeats > n_unrolled:
                yield (
                    _any_of([body, {b""}])
                    if max_repeats == n_unrolled + 1
                    else MATCH_ALL
                )
        case op.AT | op.ASSERT | op.ASSERT_NOT:
            pass
        case _:
            yield MATCH_ALL


def _analyze_char_class(members: list[tuple]) -> set[bytes] | Query:
    if any(opcode not in (op.LITERAL, op.RANGE) for opcode, _ in members):
        return MATCH_ALL
    ranges = [
        value if opcode == op.RANGE else (value, value) for opcode, value in members
    ]
    if sum(last - first + 1 for first, last in ranges) > _MAX_EXACT_STRINGS:
        return MATCH_ALL
    code_points = (code for first, last in ranges for code in range(first, last + 1))
    return {chr(code).encode(errors="surrogatepass").lower() for code in code_points}


def _any_of(branches: list[set[bytes] | Query]) -> set[bytes] | Query:
    if not any(isinstance(branch, Query) for branch in branches):
        return set().union(*branches)
    queries = tuple(map(_as_query, branches))
    return MATCH_ALL if MATCH_ALL in queries else Query(False, queries)


def _all_of(parts: Iterable[int | Query]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    )


def _as_query(known: set[bytes] | Query) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        [
            _all_of(int.from_bytes(text[i : i + 3]) for i in range(len(text) - 2))
            for text in sorted(known)
        ]
    )
