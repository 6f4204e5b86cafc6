"""Replace direct identifiers and the terms that could be used to re-identify them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from pairwell.llm.expressions import let, text_or_empty
from pairwell.llm.pii.disclosure import (
    TERM_PATTERN,
    Policy,
    find_revealing_terms,
    extract_terms,
)
from pairwell.llm.pii.identifiers import IDENTIFIERS, Identifier, identifier_spans
from pairwell.llm.pii.spans import (
    sort_by_start,
    find_matches,
    empty_spans,
    running_max_ends,
    replace_spans,
    span,
)
from pairwell.scale.joins import lookup_join
from pairwell.scale.pinning import Materialized, pin

TERM_KIND = "term"


def sanitise(
    docs: DataFrame,
    identifiers: Sequence[Identifier] = IDENTIFIERS,
    policy: Policy = Policy(),
) -> DataFrame:
    """Return every row with its ``text`` sanitised and the replaced ``spans`` of the original text.

    Identifiers are replaced with a placeholder for their kind, such as ``<EMAIL>``. Terms that
    reveal an identifier according to corpus statistics are generalised or redacted, and reported as
    spans of kind ``term``. This applies to all documents, except that terms supported only by
    near-duplicates of one text are kept in documents without an identifier (see ``Policy``).
    Documents with nothing to replace pass through unchanged.

    Null text stays null and has no spans. Texts are never truncated. Duplicate rows each count as a
    document and each produce a result. All other columns are preserved, including nulls, except
    that an existing ``spans`` column is overwritten. Empty input returns an empty result.
    """
    rows = docs.select(struct("*").alias("row"), text_or_empty().alias("text"))
    annotated = rows.withColumn("spans", identifier_spans(col("text"), identifiers))
    is_clean = size("spans") == 0
    pii_docs = _pin_with_row_ids(annotated.where(~is_clean))
    terms = pin(find_revealing_terms(rows.select("text"), pii_docs, policy))
    sanitised = _sanitise_documents(pii_docs, terms)
    clean = annotated.where(is_clean)
    confirmed_terms = pin(terms.frame.where("confirmed"))
    if confirmed_terms.rows:
        content_hash = xxhash64("text").alias("content")
        doc_terms = rows.select(
            content_hash, explode(extract_terms(col("text"))).alias("term")
        )
        matched_hashes = pin(
            lookup_join(doc_terms, confirmed_terms, ["term"])
            .select("content")
            .distinct()
        )
        clean = clean.select("row", "text", empty_spans().alias("spans"), content_hash)
        revealing_docs = _pin_with_row_ids(
            lookup_join(clean, matched_hashes, ["content"], "left_semi")
        )
        sanitised = sanitised.union(
            _sanitise_documents(revealing_docs, confirmed_terms)
        )
        clean = lookup_join(clean, matched_hashes, ["content"], "left_anti")
    combined = clean.select("row", empty_spans().alias("spans")).union(sanitised)
    return combined.select(
        col("row").withField("spans", col("spans")).alias("row")
    ).select("row.*")


def _pin_with_row_ids(docs: DataFrame) -> Materialized:
    """Materialise documents with a ``row_id``, nulling ``row.text`` to avoid storing it twice."""
    without_text = col("row").withField("text", lit(None).cast("string"))
    return pin(
        docs.withColumns({"row": without_text, "row_id": monotonically_increasing_id()})
    )


def _sanitise_documents(docs: Materialized, terms: Materialized) -> DataFrame:
    """Replace identifiers and ``terms`` in each document and return the updated ``(row, spans)``."""
    joined = lookup_join(docs, _term_spans(docs, terms), ["row_id"], "left")
    spans = sort_by_start(concat("spans", coalesce("term_spans", empty_spans())))
    annotated = joined.withColumn("spans", let(spans, _drop_covered_terms))
    sanitised_row = col("row").withField(
        "text", replace_spans(col("text"), col("spans"))
    )
    return annotated.select(sanitised_row, "spans")


def _term_spans(docs: Materialized, terms: Materialized) -> DataFrame:
    """Return ``(row_id, term_spans)`` for documents that contain revealing terms."""
    tokens = docs.frame.select(
        "row_id", explode(find_matches(col("text"), TERM_PATTERN)).alias("place")
    )
    matches = lookup_join(
        tokens.withColumn("term", lower("place.value")), terms, ["term"]
    )
    spans = collect_list(span(col("place"), lit(TERM_KIND), col("replacement")))
    return matches.groupBy("row_id").agg(spans.alias("term_spans"))


def _drop_covered_terms(ordered: Column) -> Column:
    """Drop term spans contained in an identifier span, such as the name in an email address."""
    return let(
        running_max_ends(ordered),
        lambda max_ends: F.filter(
            ordered, lambda s, i: (s.kind != TERM_KIND) | (s.end > max_ends[i])
        ),
    )
