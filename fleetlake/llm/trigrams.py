"""An inverted trigram index, searched with Boolean queries derived from regular expressions."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.columns import text_or_empty

# A subpattern that expands to more strings than this is treated as a wildcard.
_MAX_EXPANSIONS = 8
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class Query:
    """An AND (if ``needs_all``) or an OR of ``terms``, each a trigram or a nested query."""

    needs_all: bool
    terms: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        trigram_sets = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*trigram_sets)

    def evaluate(self, postings: Mapping[str, Column]) -> Column:
        """Return the bitmap of matching documents, given a posting bitmap for each trigram."""
        bitmaps = [
            postings[term] if isinstance(term, str) else term.evaluate(postings)
            for term in self.terms
        ]
        return reduce(
            lambda a, b: a.bitwiseAND(b) if self.needs_all else a.bitwiseOR(b), bitmaps
        )


def build_trigram_query(pattern: str) -> Query | None:
    """Build a query that every lower-cased match satisfies, or None if no trigram is required.

    Also returns None for a pattern that only Java can parse. A pattern that both Java and Python
    can parse must have the same semantics in both, which rules out nested character classes.
    """
    try:
        return _sequence_to_query(syntax.parse(pattern))
    except syntax.error:
        return None


def posting_block() -> Column:
    """Return the block number of ``doc_id``. Each posting bitmap covers 64 consecutive ids."""
    return F.shiftright(F.col("doc_id").cast("bigint"), 6)


def posting_bit() -> Column:
    return F.expr("shiftleft(1L, int(doc_id & 63))")


def build_index(documents: DataFrame) -> DataFrame:
    """Build a ``bitmap`` per ``trigram`` and ``block`` of the documents containing that trigram.

    Text is lower-cased, and non-ASCII characters are replaced with question marks. Persist the
    index to try new rules without rescanning the corpus. Otherwise, Spark builds only the postings
    that the queries reference. Rows with a null id are not indexed.
    """
    normalised = F.lower(F.regexp_replace(text_or_empty(), r"[^\x00-\x7F]", "?")).cast(
        "binary"
    )
    positions = F.sequence(F.lit(1), F.greatest(F.length("folded") - 2, F.lit(1)))
    trigram = F.substring("folded", F.col("position"), 3).cast("string")
    return (
        documents.filter(F.col("doc_id").isNotNull())
        .select(
            posting_block().alias("block"),
            posting_bit().alias("bit"),
            normalised.alias("folded"),
        )
        .withColumn("position", F.explode(positions))
        .groupBy(trigram.alias("trigram"), "block")
        .agg(F.bit_or("bit").alias("bitmap"))
    )


def search_index(index: DataFrame, queries: list[Query]) -> DataFrame:
    """Return ``block`` and ``candidates`` (one bitmap per query) for blocks with any candidate."""
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    by_block = (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trigram", "bitmap"))).alias(
                "postings"
            )
        )
    )
    postings = {
        trigram: F.coalesce(F.col("postings")[trigram], F.lit(0))
        for trigram in query_trigrams
    }
    candidates = F.array(*(query.evaluate(postings) for query in queries))
    return by_block.select("block", candidates.alias("candidates")).filter(
        F.exists("candidates", lambda bitmap: bitmap != 0)
    )


def _sequence_to_query(sequence: Iterable[tuple]) -> Query | None:
    """Build a query by expanding runs of regex elements into literals, up to the expansion limit."""
    required_terms, literals = [], {""}
    for opcode, argument in sequence:
        expansions = _expand_element(opcode, argument)
        if extended := _concatenate(literals, expansions):
            literals = extended
            continue
        required_terms.append(_strings_to_query(literals))
        literals = expansions or {""}
        if opcode is syntax.BRANCH:
            required_terms.append(
                _or_query([_sequence_to_query(branch) for branch in argument[1]])
            )
        elif opcode is syntax.SUBPATTERN or (
            opcode in _REPEAT_OPCODES and argument[0] > 0
        ):
            required_terms.append(_sequence_to_query(argument[-1]))
    return _and_query([*required_terms, _strings_to_query(literals)])


def _expand_element(opcode, argument) -> set[str] | None:
    """Return all lower-cased strings an element can match, or None if too many or non-ASCII."""
    if opcode is syntax.LITERAL and argument < 128:
        return {chr(argument).lower()}
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.SUBPATTERN:
        alternatives = [argument[-1]]
    elif opcode is syntax.BRANCH:
        alternatives = argument[1]
    elif opcode is syntax.IN:
        alternatives = [[member] for member in argument]
    elif opcode in _REPEAT_OPCODES and argument[1] <= _MAX_EXPANSIONS:
        alternatives = [
            list(argument[2]) * count for count in range(argument[0], argument[1] + 1)
        ]
    else:
        return None
    expansions = [
        reduce(
            _concatenate, (_expand_element(*element) for element in alternative), {""}
        )
        for alternative in alternatives
    ]
    return None if None in expansions else _concatenate({""}, set().union(*expansions))


def _concatenate(heads: set[str] | None, tails: set[str] | None) -> set[str] | None:
    if heads is None or tails is None or len(heads) * len(tails) > _MAX_EXPANSIONS:
        return None
    return {head + tail for head in heads for tail in tails}


def _strings_to_query(strings: set[str]) -> Query | None:
    return _or_query(
        [_and_query([s[i : i + 3] for i in range(len(s) - 2)]) for s in sorted(strings)]
    )


def _and_query(terms: list) -> Query | None:
    unique_terms = tuple(dict.fromkeys(term for term in terms if term is not None))
    return Query(True, unique_terms) if unique_terms else None


def _or_query(terms: list) -> Query | None:
    return None if None in terms else Query(False, tuple(terms))
