"""Trigram inverted index for finding the documents that may match a regular expression.

Follows the approach of Cox (2012). Trigrams are three lowercase ASCII characters, so one index
supports both case-sensitive and case-insensitive patterns.
"""

import re
import warnings
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from re import _parser as regex_syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Larger character classes and sets of alternatives are not selective enough to be worth expanding.
MAX_CLASS_SIZE = 6
MAX_ALTERNATIVES = 16

# Syntax that Python and Java both accept but interpret differently: character class intersections,
# nested classes, vertical whitespace and octal escapes.
_INCOMPATIBLE_SYNTAX = re.compile(r"&&|\[\^?\]?(?:\\.|[^\\\]])*\[|\\[v0]")


@dataclass(frozen=True)
class Query:
    """A boolean AND or OR of terms, where each term is a trigram or a nested query."""

    needs_all: bool
    terms: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        trigram_sets = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*trigram_sets)


ANY_TEXT = Query(True, ())


def trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies, or `ANY_TEXT` if no trigram is required.

    Patterns use Java syntax because Spark evaluates them. Patterns that Python would parse
    differently fall back to `ANY_TEXT`.
    """
    if _INCOMPATIBLE_SYNTAX.search(pattern):
        return ANY_TEXT
    try:
        with warnings.catch_warnings(action="error"):
            parsed = regex_syntax.parse(pattern, re.ASCII)
    except (re.error, ValueError, FutureWarning):
        return ANY_TEXT
    return _as_query(_analyse_sequence(parsed))


def build_index(
    documents: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build postings (``trigram``, ``block``, ``members`` bitmask) for the given or all trigrams.

    A block covers 64 consecutive IDs, so a very common trigram is distributed across all blocks
    and costs one bit per document. Duplicate IDs share a bit and null IDs are treated as 0, which
    can only cause false positives.
    """
    trigram_pattern = (
        r"\p{ASCII}{3}" if trigrams is None else _trie_pattern(sorted(trigrams))
    )
    matches = F.regexp_extract_all("text", F.lit(f"(?i)(?=({trigram_pattern}))"), 1)
    occurrences = documents.select(
        document_block().alias("block"),
        document_bitmask().alias("member"),
        F.explode_outer(F.array_distinct(matches)).alias("trigram"),
    )
    # With a plain explode, Spark would infer a filter that runs the regex on each text twice.
    return (
        occurrences.filter(F.col("trigram").isNotNull())
        .groupBy(F.lower("trigram").alias("trigram"), "block")
        .agg(F.bit_or("member").alias("members"))
    )


def find_candidates(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return ``candidates``, one document bitmask per query, for each ``block`` with a candidate.

    Postings are intersected and unioned with bitwise operations. Queries must not be `ANY_TEXT`.
    """
    trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "members")))
    return (
        index.filter(F.col("trigram").isin(trigrams))
        .groupBy("block")
        .agg(postings.alias("postings"))
        .select("block", F.array(*map(_candidate_mask, queries)).alias("candidates"))
        .filter(F.exists("candidates", lambda mask: mask != 0))
    )


def document_block() -> Column:
    return F.shiftright(_doc_id_or_zero(), 6)


def document_bitmask() -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), _doc_id_or_zero().bitwiseAND(63).cast("int")
    )


def _doc_id_or_zero() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(0))


def _candidate_mask(term: Query | str) -> Column:
    if isinstance(term, str):
        return F.coalesce(F.try_element_at("postings", F.lit(term)), F.lit(0))
    bitwise_op = Column.bitwiseAND if term.needs_all else Column.bitwiseOR
    return reduce(bitwise_op, map(_candidate_mask, term.terms))


def _trie_pattern(sorted_strings: Sequence[str]) -> str:
    """Build a regex for sorted, equal-length strings that tests each common prefix only once."""
    if not sorted_strings:
        return "(?!)"
    if not sorted_strings[0]:
        return ""
    branches = [
        rf"\x{ord(first_char):02x}" + _trie_pattern([string[1:] for string in strings])
        for first_char, strings in groupby(sorted_strings, lambda string: string[0])
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


# Result of analysing a subpattern: the exact set of strings it can match, or a fallback query.
_MatchInfo = set[str] | Query


def _analyse_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    return _concatenate(_analyse(kind.name, value) for kind, value in nodes)


def _analyse(kind: str, value) -> _MatchInfo:
    match kind, value:
        case "LITERAL", code if code < 128:
            return {chr(code).lower()}
        case "RANGE", (first, last) if last < 128:
            return {chr(code).lower() for code in range(first, last + 1)}
        case "IN", members:
            info = _alternate(
                [_analyse(opcode.name, operand) for opcode, operand in members]
            )
            return (
                info
                if isinstance(info, set) and len(info) <= MAX_CLASS_SIZE
                else ANY_TEXT
            )
        case "BRANCH", (_, branches):
            return _alternate([_analyse_sequence(branch) for branch in branches])
        case "SUBPATTERN", (_, added_flags, _, body) if not added_flags & re.UNICODE:
            return _analyse_sequence(body)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_count,
            max_count,
            body,
        ):
            body_info = _analyse_sequence(body)
            if (min_count, max_count) == (0, 1):
                return _alternate([{""}, body_info])
            repeats = min(min_count, 3)
            return _concatenate(
                [body_info] * repeats + [ANY_TEXT] * (max_count > repeats)
            )
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {""}
    return ANY_TEXT


def _concatenate(parts: Iterable[_MatchInfo]) -> _MatchInfo:
    segments, prefixes = [], {""}
    for part in parts:
        if isinstance(part, Query):
            segments += [prefixes, part]
            prefixes = {""}
        elif len(prefixes) * len(part) > MAX_ALTERNATIVES:
            segments.append(prefixes)
            prefixes = part
        else:
            prefixes = {prefix + suffix for prefix in prefixes for suffix in part}
    if not segments:
        return prefixes
    subqueries = dict.fromkeys(map(_as_query, [*segments, prefixes]))
    return Query(True, tuple(query for query in subqueries if query != ANY_TEXT))


def _alternate(branches: Sequence[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _or_queries([_as_query(branch) for branch in branches])


def _as_query(known: _MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    trigram_groups = (
        tuple(text[i : i + 3] for i in range(len(text) - 2)) for text in sorted(known)
    )
    return _or_queries([Query(True, trigrams) for trigrams in trigram_groups])


def _or_queries(queries: Sequence[Query]) -> Query:
    return ANY_TEXT if ANY_TEXT in queries else Query(False, tuple(queries))
