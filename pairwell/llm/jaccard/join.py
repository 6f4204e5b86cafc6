"""Spark execution plan for the Jaccard join.

1. Deduplicate documents with identical token sets into a single node.
2. Prune nodes that share too few tokens with the union of all others.
3. Partition the rest into size-bounded groups of similar sets, each stored with its token union.
4. Use the rarest tokens of the token-group matrix, formed by those unions, to find candidate pairs
   of groups.
5. Query each member against its candidate groups. Its overlap with a group's union is an upper
   bound on its overlap with every set in that group, so the exact comparison runs only if the bound
   meets the threshold.

Partitioning affects only performance: any partition yields the same links. When only connected
components are needed, groups in the same dense cluster of near-duplicates (the ``crowd`` column)
are not compared with each other.
"""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pairwell.llm.classes import (
    LINK_SUMMARY_SCHEMA,
    deduplicate_by_content,
    with_components,
)
from pairwell.llm.expressions import text_or_empty
from pairwell.llm.jaccard.groups import GROUP_TYPE, TokenGroup
from pairwell.llm.jaccard.partition import (
    dense_cluster_links,
    find_dense_clusters,
    links_within,
    partition,
    build_token_groups,
)
from pairwell.llm.jaccard.screen import owner_code, shared_token_bounds
from pairwell.llm.jaccard.shingles import set_digest, shingle_sets
from pairwell.llm.tasks import select_id_and_text, map_rows, map_texts
from pairwell.scale.joins import many_to_many_join
from pairwell.scale.pinning import Materialized, pin
from pairwell.scale.ranking import top_n_per_group

# Bottom-k sample size. A set's smallest tokens are a random sample that similar sets mostly share.
_SAMPLE_SIZE = 9
# Comparing two groups takes about as long as producing this many rows.
_ROWS_PER_PAIR = 2_000

_PROFILE_SCHEMA = (
    "doc_id bigint, row_key struct<doc_id bigint, text_hash bigint>, n_shingles bigint,"
    " content binary, owner bigint, sample array<bigint>"
)


def jaccard_join(docs: DataFrame, threshold: float = 0.8, width: int = 5) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for every row of ``docs``.

    Each document is represented by its set of ``width``-word shingles, with A-Z lowercased; shorter
    texts form a single shingle. Two rows are linked if their Jaccard similarity is at least
    ``threshold``. ``component_id`` is the smallest id in the connected component, and ``n_links``
    counts directly linked rows. The result is exact apart from 64-bit shingle hash collisions.

    Texts that are null or have no words are never linked. Duplicate rows count as copies of each
    other and each get a result. A null id stays null and is never the ``component_id`` of a
    component with a non-null id. Other columns are ignored, and empty input gives an empty result.
    """
    clusters = _find_duplicate_clusters(docs, threshold, width, count_links=True)
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep one row, with all its columns, per connected component of ``jaccard_join``.

    The row with the smallest id is kept, only once if it is duplicated. Unlinked rows, such as
    those without words, are all kept. Link counts are not needed, so a dense cluster of
    near-duplicates takes linear rather than quadratic time.
    """
    linked = _find_duplicate_clusters(docs, threshold, width, count_links=False).where(
        col("n_links") > 0
    )
    components = pin(linked.select("row_key", "content", "component_id").distinct())
    rows = docs.select(struct("*").alias("row"), _row_key())
    rows = rows.join(components.hinted, "row_key", "left")
    # If all ids in a component are null, its rows can only be distinguished by content.
    dedup_key = struct("component_id", when(isnull("component_id"), col("content")))
    has_min_id = col("row_key.doc_id").eqNullSafe(col("component_id"))
    candidates = rows.where(isnotnull("content") & has_min_id).withColumn(
        "group", dedup_key
    )
    deduplicated = top_n_per_group(candidates, ["group"], ["row_key"], 1)
    return (
        rows.where(isnull("content"))
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _find_duplicate_clusters(
    docs: DataFrame, threshold: float, width: int, count_links: bool
) -> DataFrame:
    """Assign every row to a duplicate cluster.

    If ``count_links`` is false, ``n_links`` only indicates whether the row has any links.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("threshold must lie in (0, 1] and width must be positive")
    ratio = Fraction(threshold).limit_denominator(10**6)
    texts = select_id_and_text(docs).select("*", _row_key())
    profiles = pin(
        map_texts(texts, lambda batch: _profile_batch(batch, width), _PROFILE_SCHEMA),
        tokens=coalesce(F.sum("n_shingles"), lit(0)),
    )
    agg_exprs = [
        F.min(name).alias(name) for name in ("row_key", "n_shingles", "owner", "sample")
    ]
    nodes = deduplicate_by_content(profiles.frame, "doc_id", *agg_exprs)
    bounds = shared_token_bounds(
        texts.select("text"), width, profiles.metrics["tokens"]
    )
    is_candidate = (
        col("shared") * ratio.denominator >= col("n_shingles") * ratio.numerator
    )
    members = partition(pin(nodes.frame.join(bounds, "owner").where(is_candidate)))
    if not count_links:
        members = find_dense_clusters(texts, members, width, ratio)
    groups = pin(build_token_groups(texts, members, width))
    internal_links = links_within(groups.frame, ratio).union(
        dense_cluster_links(members)
    )
    cross_group_links = map_rows(
        _group_pairs(pin(_with_probes(groups, ratio)), ratio),
        lambda left, right: TokenGroup.read(left).links_with(
            TokenGroup.read(right), ratio
        ),
        LINK_SUMMARY_SCHEMA,
    )
    rows = profiles.select("doc_id", "row_key", "n_shingles", "content")
    return with_components(
        rows, "doc_id", nodes, internal_links.union(cross_group_links)
    )


def _row_key() -> Column:
    """Build a join key that identifies a row across scans, even if its id is null or not unique."""
    text_hash = xxhash64(text_or_empty()).alias("text_hash")
    return struct(col("doc_id").cast("bigint").alias("doc_id"), text_hash).alias(
        "row_key"
    )


def _profile_batch(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    sets = shingle_sets(batch["text"], width)
    sizes = [len(tokens) for tokens in sets]
    digests = [set_digest(tokens) for tokens in sets]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "row_key": batch["row_key"],
            "n_shingles": sizes,
            "content": pa.array(
                digests, pa.binary(), mask=[not size for size in sizes]
            ),
            "owner": [owner_code(digest) for digest in digests],
            "sample": pa.array(
                [tokens[:_SAMPLE_SIZE] for tokens in sets], pa.list_(pa.int64())
            ),
        }
    )


def _with_probes(groups: Materialized, threshold: Fraction) -> DataFrame:
    """Return ``(crowd, group, probes)`` for the groups that may link to other groups."""

    def add_probes(
        cluster_id: pa.Scalar, serialized: pa.StructScalar, rows: pa.ListScalar
    ) -> pa.RecordBatch:
        group = TokenGroup.read(serialized)
        tokens, counts = (field.to_numpy() for field in rows.values.flatten())
        probes = pa.array(
            [group.probes(tokens, counts, threshold)], pa.list_(pa.int64())
        )
        return pa.record_batch(
            {"crowd": [cluster_id], "group": group.stored(), "probes": probes}
        )

    matrix = groups.frame.select("group_id", explode("group.tokens").alias("token"))
    shared_tokens = pin(matrix.groupBy("token").count().where(col("count") > 1))
    rows = sort_array(collect_list(struct("token", "count"))).alias("rows")
    # Use a sort-merge join because both sides grow with the corpus. Skew is limited: a token found
    # in every group is only one of hundreds per group, and adaptive execution splits its partition.
    by_group = (
        matrix.join(shared_tokens.frame.hint("merge"), "token")
        .groupBy("group_id")
        .agg(rows)
    )
    with_counts = groups.frame.join(by_group, "group_id").select(
        "crowd", "group", "rows"
    )
    schema = f"crowd bigint, group {GROUP_TYPE}, probes array<bigint>"
    return map_rows(with_counts, add_probes, schema).where("size(probes) > 0")


def _group_pairs(groups: Materialized, threshold: Fraction) -> DataFrame:
    """Pair groups from different clusters that share a probe token and have compatible set sizes."""
    summary = struct(
        "crowd",
        (F.min("smallest") * threshold.numerator).alias("needs"),
        (F.max("largest") * threshold.denominator).alias("offers"),
    )
    sizes = {"smallest": array_min("group.sizes"), "largest": array_max("group.sizes")}
    exploded = groups.frame.withColumns(sizes).withColumn("token", explode("probes"))
    probes = pin(
        exploded.groupBy("crowd", "token").agg(summary.alias("one")).drop("crowd")
    )
    pairs = (
        many_to_many_join(probes, probes.renamed(one="two"), ["token"])
        .where("one.crowd < two.crowd")
        .where("one.needs <= two.offers AND two.needs <= one.offers")
        .selectExpr("one.crowd", "two.crowd AS other_crowd")
    )
    pairs = pin(pairs.distinct())
    cluster_groups = groups.select("crowd", "group")
    left = many_to_many_join(
        pairs.spread(pairs.rows * _ROWS_PER_PAIR), cluster_groups, ["crowd"]
    )
    right = cluster_groups.renamed(crowd="other_crowd", group="other")
    return many_to_many_join(left, right, ["other_crowd"]).select("group", "other")
