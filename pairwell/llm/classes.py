"""From links found in tiles to one row per input with its class of near duplicates.

Rows with equal ``content`` are folded into one *node* before anything is compared. A *tile*
compares two bounded blocks of nodes. It does not emit its links, of which near copies have
quadratically many, but a *finding* per linked node: how many rows it is linked with there, and the
smallest node that it reaches there. Findings connect exactly what the links connect.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, monotonically_increasing_id

from pairwell.scale.components import label_connected_components
from pairwell.scale.joins import lookup_join
from pairwell.scale.pinning import Materialized, FrameLike, pin

LINK_SUMMARY_SCHEMA = "node bigint, other bigint, links bigint"


class Block(NamedTuple):
    """One side of a tile: its node ids and the number of rows each node represents."""

    nodes: np.ndarray
    copies: np.ndarray


def deduplicate_by_content(
    df: DataFrame, id_column: str, *agg_exprs: Column, **metrics: Column
) -> Materialized:
    """Return ``(content, first_id, copies, *agg_exprs, node)`` per distinct non-null content."""
    deduplicated_df = (
        df.where(col("content").isNotNull())
        .groupBy("content")
        .agg(F.min(id_column).alias("first_id"), count("*").alias("copies"), *agg_exprs)
    )
    return pin(
        deduplicated_df.withColumn("node", monotonically_increasing_id()), **metrics
    )


def summarize_links(
    left: Block, right: Block, left_indices: np.ndarray, right_indices: np.ndarray
) -> pa.RecordBatch:
    """Summarize a tile's links per node. Each link is given once, as a left and a right index."""
    nodes, inverse = np.unique(
        np.concatenate([left.nodes, right.nodes]), return_inverse=True
    )
    src = inverse[left_indices]
    dst = inverse[len(left.nodes) + right_indices]
    link_counts = np.bincount(src, right.copies[right_indices], len(nodes))
    link_counts += np.bincount(dst, left.copies[left_indices], len(nodes))
    is_linked = link_counts > 0
    return pa.record_batch(
        {
            "node": nodes[is_linked],
            "other": nodes[_connected_component_roots(len(nodes), src, dst)[is_linked]],
            "links": link_counts[is_linked].astype(np.int64),
        }
    )


def with_components(
    rows: FrameLike, id_column: str, nodes: Materialized, summaries_df: DataFrame
) -> DataFrame:
    """Add ``n_links`` (count of directly linked rows) and ``component_id`` (smallest reachable id).

    Exact duplicates are linked to each other. Rows with null content have no links.
    """
    edges = pin(
        summaries_df.groupBy("node", "other").agg(F.sum("links").alias("links"))
    )
    degrees_df = edges.frame.groupBy("node").agg(F.sum("links").alias("links"))
    labelled_df = nodes.frame.join(
        label_connected_components(edges).join(degrees_df, "node"), "node", "left"
    )
    members = pin(
        labelled_df.select(
            "content",
            "first_id",
            coalesce("label", "node").alias("label"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        ).where(col("n_links") > 0)
    )
    component_ids_df = members.frame.groupBy("label").agg(
        F.min("first_id").alias("component_id")
    )
    components_df = lookup_join(
        members, members.reduced_to(component_ids_df), ["label"]
    )
    by_content = members.reduced_to(
        components_df.select("content", "n_links", "component_id")
    )
    return lookup_join(rows, by_content, ["content"], "left").withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": coalesce("component_id", id_column),
        }
    )


def _connected_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's component, using vectorized union-find."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots
