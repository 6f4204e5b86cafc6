"""Predefined jobs for the ``documents``, ``labels``, ``embeddings`` and ``pages`` tables.

Each job applies one operator to a whole table and reports on every row. Where the result can be
expressed in DuckDB SQL, the equivalent query is defined next to the job.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from pairwell.llm.backoff import score_leave_one_out
from pairwell.llm.embedding_dedup import find_embedding_duplicates
from pairwell.llm.expressions import WORD_PATTERN
from pairwell.llm.fingerprints import with_fingerprints
from pairwell.llm.jaccard import jaccard_join
from pairwell.llm.licenses import NAMES, NOTICES, scan_licenses
from pairwell.llm.mixing import mix_sources
from pairwell.llm.packing import bucket_sequences, split_into_pieces
from pairwell.llm.pii import IDENTIFIERS, sanitise
from pairwell.llm.quality import AttentionModel, fit_quality_model, with_quality
from pairwell.llm.tokenizing import Vocabulary
from pairwell.llm.urls import apply_url_rules
from pairwell.scale.ranking import with_running_total

# Documents that score below this threshold are rejected.
QUALITY_THRESHOLD = 0.3

# Explicit allow and block rules by domain and path prefix.
SITE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
# Keywords that block a host when no site rule matches.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Transitively cluster documents whose five-word shingles have Jaccard similarity >= 0.8.

    Returns ``(doc_id, n_shingles, component_id, n_links)``.
    """
    return jaccard_join(read(spark, tables, "documents"))


_COMPONENTS_SQL = """
reached AS (
    SELECT id, id AS other FROM members
    UNION SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other),
classes AS (
    SELECT id, min(other) AS component_id,
        (SELECT count(*) FROM links WHERE links.id = reached.id) AS n_links
    FROM reached GROUP BY id)"""

NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE members AS (
    SELECT doc_id AS id,
        regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{WORD_PATTERN}')
            AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT id, words[place:place + 4] AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS place FROM members)
    WHERE len(words) > 0),
sizes AS (SELECT id, count(shingle) AS size FROM members LEFT JOIN shingles USING (id) GROUP BY id),
sized AS (FROM shingles JOIN sizes USING (id)),
links AS (
    SELECT a.id, z.id AS other FROM sized a JOIN sized z USING (shingle) WHERE a.id <> z.id
    GROUP BY a.id, z.id, a.size, z.size HAVING 5 * count(*) >= 4 * (a.size + z.size - count(*))),
{_COMPONENTS_SQL}
SELECT id AS doc_id, size AS n_shingles, component_id, n_links FROM classes JOIN sizes USING (id)
"""


def license_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report which licences each document mentions by name or quotes.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe matches on the names of
    four common licences. ``labels`` also includes all other matched templates, ``score`` is the
    highest coverage of any match, and ``spans`` lists every match.
    """
    scanned = scan_licenses(read(spark, tables, "documents"), NAMES + NOTICES)
    with_base = scanned.withColumn(
        "base", F.filter("spans", lambda s: s.template < len(NAMES))
    )

    def format_labels(spans_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{spans_col}.label")), ",")

    return with_base.select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("spans").alias("labels"),
        coalesce(array_max("spans.coverage"), lit(0.0)).alias("score"),
        _format_spans(col("spans"), "label").alias("spans"),
    )


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a 64-byte MinHash fingerprint per document for later similarity estimation.

    Returns ``(doc_id, fingerprint)``. Compare two fingerprints with ``Fingerprinter().likeness``.
    """
    return with_fingerprints(read(spark, tables, "documents")).select(
        "doc_id", "fingerprint"
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Mix sources by ``round_robin_weights`` to the original corpus size, capped at three epochs.

    Returns ``(doc_id, size, source_size, target, taken, copies, source)``, with sizes in words.
    """
    docs = read(spark, tables, "documents")
    report = mix_sources(docs, round_robin_weights(docs)).report()
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_running_total(sources, [asc_nulls_last("source")], lit(1), "rank")
    return ranked.select("source", ((col("rank") - 1) % 3 + 1).alias("weight"))


def embedding_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster embeddings with cosine similarity >= 0.9 and mark the first of each cluster as kept.

    Returns ``(vec_id, n_links, component_id, kept)``.
    """
    return find_embedding_duplicates(read(spark, tables, "embeddings"))


EMBEDDING_CLASSES_SQL = f"""
WITH RECURSIVE members AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    FROM members
    WHERE list_count(vector) = len(vector) AND isfinite(list_sum(vector))
        AND (list_min(vector) <> 0 OR list_max(vector) <> 0)),
links AS (
    SELECT a.id, z.id AS other FROM usable a, usable z
    WHERE a.id <> z.id AND list_cosine_similarity(a.vector, z.vector) >= 0.9),
{_COMPONENTS_SQL}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM classes
"""


def backoff_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model.

    Returns ``(doc_id, n_words, n_backoffs, log_score, perplexity)``. High perplexity indicates text
    unlike the rest of the corpus; very low perplexity indicates text duplicated within it.
    """
    return score_leave_one_out(read(spark, tables, "documents"))


def packing_manifest(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """List the training sequences of up to 4096 tokens, with a checksum in place of the token ids.

    Returns ``(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, bucket)``. Each
    piece forms its own sequence, so ``offset`` is always 0.
    """
    pieces = split_into_pieces(
        read(spark, tables, "documents"), Vocabulary.word_bpe(tokenizers)
    )
    sequences = bucket_sequences(with_checksums(pieces).drop("token_ids"))
    return sequences.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "bucket",
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add the ``ids_crc32`` checksum and sequence ``offset`` a loader needs to verify a piece."""
    return pieces.withColumns({"ids_crc32": crc32("token_ids"), "offset": expr("0L")})


def personal_data_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count and locate the PII in each document without exposing the matched values.

    Returns ``doc_id``, a count per identifier kind, ``base_sha256`` as a digest of the identifier
    spans, and all ``spans`` as ``kind:start:end``, including those of sensitive terms.
    """
    scanned = sanitise(read(spark, tables, "documents").select("doc_id", "text"))
    kinds = [identifier.kind for identifier in IDENTIFIERS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda s: s.kind.isin(*selected_kinds))

    return scanned.select(
        "doc_id",
        *(size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds),
        sha2(_format_spans(filter_spans(*kinds), "kind"), 256).alias("base_sha256"),
        _format_spans(col("spans"), "kind").alias("spans"),
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document with a model trained without the labels of the 20% ``held_out`` split.

    Returns ``(doc_id, held_out, score, predicted)``.
    """
    docs = read(spark, tables, "documents")
    score = col("quality.score")
    return with_quality(docs, quality_model(spark, docs, tables)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        score,
        (score >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def quality_model(spark: SparkSession, docs: DataFrame, tables: str) -> AttentionModel:
    """Fit the quality model on the labelled documents that are not held out."""
    return fit_quality_model(docs, read(spark, tables, "labels").where(~_is_held_out()))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block each page by the longest matching site rule, falling back to host keywords.

    Returns ``(page_id, host, path, rule, verdict, pattern)``: ``rule`` is the site rule applied,
    and ``pattern`` is the keyword pattern applied when no site rule matched.
    """
    rules = [(rule, verdict, 1) for rule, verdict in SITE_RULES.items()]
    rules += [(f"*^{word}^*", "block", 0) for word in BLOCKED_HOST_WORDS]
    structs = array(*(struct(*map(lit, rule)) for rule in rules))
    rules_df = (
        spark.range(0, 1, 1, 1)
        .select(inline(structs))
        .toDF("rule", "verdict", "priority")
    )
    verdicts = apply_url_rules(
        read(spark, tables, "pages").select("page_id", "url"), rules_df
    )
    site, word = (when(col("priority") == priority, col("rule")) for priority in (1, 0))
    return verdicts.select(
        "page_id", "host", "path", site.alias("rule"), "verdict", word.alias("pattern")
    )


URL_VERDICTS_SQL = f"""
WITH parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            '{ascii_uppercase}', '{ascii_lowercase}') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
sites AS (SELECT unnest({list(SITE_RULES)}) AS rule, unnest({list(SITE_RULES.values())}) AS says),
words AS (SELECT unnest({list(BLOCKED_HOST_WORDS)}) AS word),
judged AS (
    SELECT *,
        (SELECT max_by(rule, len(rule)) FROM sites
            WHERE ends_with('.' || host, '.' || split_part(rule, '/', 1))
                AND starts_with(path, rule[instr(rule, '/'):])) AS rule,
        (SELECT max_by(word, (len(word), word)) FROM words
            WHERE list_contains(regexp_extract_all(host, '[a-z0-9]+'), word)) AS word
    FROM parts)
SELECT page_id, host, path, rule, coalesce(says, if(word IS NULL, 'allow', 'block')) AS verdict,
    if(rule IS NULL, '*^' || word || '^*', NULL) AS pattern
FROM judged LEFT JOIN sites USING (rule)
"""


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _format_spans(spans: Column, label_field: str) -> Column:
    entries = transform(spans, lambda s: concat_ws(":", s[label_field], s.start, s.end))
    return array_join(entries, ",")
