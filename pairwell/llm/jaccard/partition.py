"""Partitioning of token sets into size-bounded groups of similar sets.

The *members* of a partition are rows ``(node, row_key, copies, n_shingles, anchor, crowd, parts)``.
Members with the same ``anchor`` (the blocking key) are hash-partitioned into ``parts`` groups.
``crowd`` identifies a *dense cluster*: members that fill several groups and are known to be
connected. It is null for all other members.
"""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    median,
    pmod,
    size,
    struct,
    xxhash64,
)

from pairwell.llm.classes import LINK_SUMMARY_SCHEMA
from pairwell.llm.jaccard.groups import GROUP_TYPE, TokenGroup
from pairwell.llm.jaccard.shingles import shingle_sets
from pairwell.llm.tasks import map_rows
from pairwell.scale.components import label_connected_components
from pairwell.scale.joins import lookup_join
from pairwell.scale.limits import BLOCK_SIZE
from pairwell.scale.pinning import Materialized, pin

# A group holds ``BLOCK_SIZE`` sets of this size, or fewer if the sets are larger.
_TYPICAL_TOKEN_COUNT = 500
# Up to this many groups, an all-pairs comparison costs no more than dense cluster detection.
_GROUP_COUNT_THRESHOLD = 8


def partition(nodes: Materialized) -> Materialized:
    """Convert nodes to member rows, so that similar sets usually get the same anchor.

    A set's anchor is the smallest token in its ``sample`` whose frequency is at least half the
    median for that sample. This skips rare tokens introduced by edits.
    """
    samples = nodes.frame.select("node", explode("sample").alias("anchor"))
    anchor_counts = samples.groupBy("anchor").agg(count("*").alias("votes"))
    frequent_anchors = F.filter(
        collect_list(struct("anchor", "votes")),
        lambda x: 2 * x.votes >= median("votes"),
    )
    candidates = lookup_join(samples, anchor_counts, ["anchor"]).groupBy("node")
    anchors = candidates.agg(array_min(frequent_anchors)["anchor"].alias("anchor"))
    anchored = nodes.frame.join(anchors, "node")
    return _build_members(anchored.withColumn("crowd", lit(None).cast("bigint")))


def find_dense_clusters(
    texts: DataFrame, members: Materialized, width: int, threshold: Fraction
) -> Materialized:
    """Find dense clusters among the members of skewed anchors and give each its own anchor.

    These members are hash-partitioned twice, independently, and compared only within each group.
    Groups from the two rounds overlap, so near-duplicates are connected in linear time. Any member
    that is missed keeps its original anchor, so correctness is unaffected.
    """
    skewed_members = members.where(col("parts") > _GROUP_COUNT_THRESHOLD)
    if skewed_members.frame.isEmpty():
        return members
    links = pin(
        links_within(
            build_token_groups(texts, skewed_members, width, deals=2), threshold
        )
    )
    labelled = pin(
        members.frame.drop("crowd").join(
            label_connected_components(links), "node", "left"
        )
    )
    large_components = _group_counts_by_key(labelled, "label").where(col("parts") > 1)
    clusters = large_components.frame.select("label", col("label").alias("crowd"))
    with_clusters = lookup_join(labelled, clusters, ["label"], "left")
    return _build_members(
        with_clusters.withColumn("anchor", coalesce("crowd", "anchor"))
    )


def build_token_groups(
    texts: DataFrame, members: Materialized, width: int, deals: int = 1
) -> DataFrame:
    """Assign each member to one group in each of ``deals`` rounds of hash partitioning.

    Returns ``(group_id, crowd, group)``. A group outside any dense cluster counts as its own
    cluster. Members are shuffled as texts, which are smaller than their token sets.
    """

    def build_group(
        group_id: pa.Scalar, cluster_id: pa.Scalar, rows: pa.ListScalar
    ) -> pa.RecordBatch:
        nodes, copies, member_texts = rows.values.flatten()
        sets = shingle_sets(member_texts, width)
        group = TokenGroup.of(nodes.to_numpy(), copies.to_numpy(), sets)
        return pa.record_batch(
            {"group_id": [group_id], "crowd": [cluster_id], "group": group.stored()}
        )

    replicated = members.frame.withColumn("deal", explode(lit(list(range(deals)))))
    bucket = pmod(xxhash64("deal", "row_key"), col("parts"))
    group_id = xxhash64("deal", "anchor", bucket)
    keys = group_id.alias("group_id"), coalesce("crowd", group_id).alias("crowd")
    assigned = texts.join(
        pin(replicated.select("row_key", "node", "copies", *keys)).hinted, "row_key"
    )
    rows = collect_set(struct("node", "copies", "text"))
    schema = f"group_id bigint, crowd bigint, group {GROUP_TYPE}"
    return map_rows(
        assigned.groupBy("group_id", "crowd").agg(rows), build_group, schema
    )


def links_within(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Summarize the links between members of the same group."""
    return map_rows(
        groups.where(size("group.nodes") > 1).select("group"),
        lambda group: TokenGroup.read(group).links_within(threshold),
        LINK_SUMMARY_SCHEMA,
    )


def dense_cluster_links(members: Materialized) -> DataFrame:
    """Return link summary rows that connect each dense cluster, with one link per member."""
    cluster_members = members.frame.where(isnotnull("crowd"))
    return cluster_members.selectExpr("node", "crowd AS other", "1L AS links")


def _build_members(anchored: DataFrame) -> Materialized:
    rows = pin(
        anchored.select("node", "row_key", "copies", "n_shingles", "anchor", "crowd")
    )
    return pin(lookup_join(rows, _group_counts_by_key(rows, "anchor"), ["anchor"]))


def _group_counts_by_key(rows: Materialized, key: str) -> Materialized:
    """Return ``(key, parts)``: the number of groups needed to hold the sets of each key."""
    weighted_count = F.sum(greatest(col("n_shingles") / _TYPICAL_TOKEN_COUNT, lit(1)))
    group_count = ceil(weighted_count / BLOCK_SIZE.of(rows.spark)).alias("parts")
    return rows.reduced_to(rows.frame.groupBy(key).agg(group_count))
