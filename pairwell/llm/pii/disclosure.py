"""Measure how much a term discloses about a protected entity (based on Sánchez and Batet, 2016).

An entity mentioned in n of N documents has information content log(N / n). A term's *disclosure* is
its pointwise mutual information (PMI) with the entity divided by that information content: 1 if the
term occurs only with the entity, 0 if the two are independent.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    explode,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    substring,
    transform,
    xxhash64,
)

from pairwell.llm.expressions import let
from pairwell.llm.pii.evidence import filter_by_independent_support
from pairwell.llm.pii.spans import Excerpt, with_excerpts
from pairwell.scale.joins import many_to_many_join, lookup_join
from pairwell.scale.pinning import Materialized, pin

TERM_PATTERN = r"[\p{L}\p{M}]+"
REDACTION_PLACEHOLDER = "<REDACTED>"

_ENTITY_TERM_KEY = ["entity", "term"]


def first_letters(term: Column) -> Column:
    """Generalise a term to its first two letters followed by a wildcard."""
    return concat(substring(term, 1, 2), lit("*"))


class Policy(NamedTuple):
    """Settings for detecting and replacing revealing terms.

    A term co-occurs with an entity if both appear in the same document. It is revealing if they
    co-occur in at least ``min_support`` documents and its disclosure exceeds ``max_disclosure``. It
    is then replaced by ``generalise(term)``, which must not itself be a term. If the generalisation
    is null or also revealing, the term is redacted instead.

    Duplicating a document correlates all its rare words with its entities. A term is therefore only
    *confirmed*, and also replaced in documents without an entity, if it reaches ``min_support``
    with near-duplicates counted once. Near-duplicates are texts whose three-word shingles have a
    Jaccard similarity of at least ``copy_likeness``.
    """

    max_disclosure: float = 0.9
    min_support: int = 2
    generalise: Callable[[Column], Column] = first_letters
    copy_likeness: float = 0.5


def extract_terms(text: Column) -> Column:
    """Return the distinct lowercased terms in a text."""
    return array_distinct(regexp_extract_all(lower(text), lit(TERM_PATTERN), 0))


def find_revealing_terms(
    texts: DataFrame, pii_docs: Materialized, policy: Policy
) -> DataFrame:
    """Return ``(term, replacement, confirmed)`` for each term that reveals an entity.

    ``texts`` is the whole corpus, and ``pii_docs`` has the ``text`` and ``spans`` of documents that
    mention entities. All counts use partial aggregation, so no term or entity becomes a hot key.
    """
    n_docs = texts.count()
    mentions = pin(_entity_mentions(pii_docs.frame, policy), most=F.max("with_entity"))
    mention_row_ids = mentions.frame.select("row_id").distinct()
    mention_docs = pin(
        lookup_join(pii_docs.select("row_id", "text"), mention_row_ids, ["row_id"])
    )
    doc_terms = mention_docs.frame.select("row_id", _explode_terms(policy))

    def is_revealing(
        joint_count: Column, entity_count: Column = col("with_entity")
    ) -> Column:
        information = log(float(n_docs) / entity_count)
        pmi = information + log(joint_count / col("with_term"))
        return (joint_count >= policy.min_support) & (
            pmi > policy.max_disclosure * information
        )

    # A pair's joint count is bounded by the term's count across documents with any entity, and by
    # the entity's count. Use this bound to prune terms before the join and pairs before aggregation.
    term_counts = doc_terms.groupBy("term").agg(count("*").alias("with_any"))
    term_counts = pin(term_counts.where(col("with_any") >= policy.min_support))
    upper_bound = least("with_any", lit(mentions.metrics["most"] or 1))
    candidates = _document_frequencies(texts, term_counts, policy).where(
        is_revealing(upper_bound, upper_bound)
    )
    pairs = many_to_many_join(
        pin(lookup_join(doc_terms, candidates, ["term"])), mentions, ["row_id"]
    )
    pairs = pairs.where(is_revealing(least("with_any", "with_entity")))
    pair_counts = pairs.groupBy(*_ENTITY_TERM_KEY, "with_entity", "with_term").count()
    revealing = pin(
        pair_counts.where(is_revealing(col("count"))).select(*_ENTITY_TERM_KEY)
    )
    occurrences = lookup_join(
        pairs.select(*_ENTITY_TERM_KEY, "row_id"),
        revealing,
        _ENTITY_TERM_KEY,
        "left_semi",
    )
    confirmed = filter_by_independent_support(
        occurrences,
        _ENTITY_TERM_KEY,
        mention_docs,
        policy.min_support,
        policy.copy_likeness,
    )
    term_flags = revealing.frame.select("term", lit(False).alias("confirmed"))
    term_flags = term_flags.union(confirmed.select("term", lit(True))).groupBy("term")
    return _with_replacements(
        pin(term_flags.agg(F.max("confirmed").alias("confirmed"))), policy
    )


def _with_replacements(revealing: Materialized, policy: Policy) -> DataFrame:
    terms = revealing.frame.withColumn("broader", policy.generalise(col("term")))
    redactions = revealing.frame.select(
        col("term").alias("broader"), lit(REDACTION_PLACEHOLDER).alias("instead")
    )
    joined = lookup_join(terms, revealing.reduced_to(redactions), ["broader"], "left")
    replacement = coalesce("instead", "broader", lit(REDACTION_PLACEHOLDER))
    return joined.select("term", replacement.alias("replacement"), "confirmed")


def _entity_mentions(pii_docs: DataFrame, policy: Policy) -> DataFrame:
    """Return ``(entity, row_id, with_entity)`` per document and entity meeting ``min_support``.

    Entities that occur in exactly the same documents are revealed by the same terms, so only one
    representative is kept. A long address list and its duplicate then cost no more than one address.
    """

    def hash_entities(excerpt: Excerpt) -> Column:
        return transform(
            "spans",
            lambda span: xxhash64(span.kind, lower(excerpt(span.start, span.end))),
        )

    entity_hashes = array_distinct(with_excerpts(col("text"), hash_entities))
    mentions = pin(pii_docs.select("row_id", explode(entity_hashes).alias("entity")))
    frequent_entities = (
        mentions.frame.groupBy("entity")
        .agg(
            count("*").alias("with_entity"),
            bit_xor(xxhash64("row_id")).alias("rows_hash"),
        )
        .where(col("with_entity") >= policy.min_support)
        .groupBy("with_entity", "rows_hash")
        .agg(F.min("entity").alias("entity"))
    )
    return lookup_join(mentions, frequent_entities.drop("rows_hash"), ["entity"])


def _explode_terms(policy: Policy) -> Column:
    return explode(_with_generalisations(extract_terms(col("text")), policy)).alias(
        "term"
    )


def _with_generalisations(terms: Column | str, policy: Policy) -> Column:
    """Append the terms' generalisations, which are counted and scored like regular terms."""

    def append_generalisations(base_terms: Column) -> Column:
        generalised = transform(base_terms, lambda term: policy.generalise(term))
        return concat(base_terms, array_compact(array_distinct(generalised)))

    return let(terms, append_generalisations)


def _document_frequencies(
    texts: DataFrame, candidates: Materialized, policy: Policy
) -> DataFrame:
    """Add ``with_term``, the corpus-wide document frequency, to each candidate term."""
    doc_terms = texts.select(_explode_terms(policy))
    doc_frequency = count("*").alias("with_term")
    if candidates.fits_broadcast:
        return (
            lookup_join(doc_terms, candidates, ["term"])
            .groupBy(*candidates.frame.columns)
            .agg(doc_frequency)
        )
    return doc_terms.groupBy("term").agg(doc_frequency).join(candidates.frame, "term")
