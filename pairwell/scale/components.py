"""Connected components by graph contraction, without collecting a node's edges in one task."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from pairwell.scale.joins import lookup_join
from pairwell.scale.pinning import Materialized, FrameLike, pin, step_tables

_EDGE_COLUMNS = ["node", "other"]


def label_connected_components(input_edges: Materialized) -> DataFrame:
    """Return ``(node, label)`` for edges ``(node, other)``; the label is a node of the component.

    Every node must appear in the ``node`` column of at least one edge, which may be a self-loop.

    Each iteration merges every node into the lowest-ranked node among itself and its neighbours.
    Ranking by id contracts stars in one step. Using a new random ranking every other iteration
    shrinks long chains by a constant factor, so the number of iterations is logarithmic.
    """
    not_self_loop = col("node") != col("other")
    labels = input_edges.frame.select("node", col("node").alias("label")).distinct()
    edges = input_edges.select(*_EDGE_COLUMNS).where(not_self_loop)
    with step_tables(input_edges.spark) as materialize_step:
        for step in count():
            if not edges.rows:
                return labels
            symmetric_edges = edges.frame.union(
                edges.frame.select(*reversed(_EDGE_COLUMNS))
            )
            min_rank_node = F.min(
                least(
                    *(_node_rank_struct(endpoint, step) for endpoint in _EDGE_COLUMNS)
                )
            )["node"]
            node_mapping = pin(
                symmetric_edges.groupBy("node").agg(min_rank_node.alias("label"))
            )
            labels = relabel_nodes(labels, "label", node_mapping)
            relabeled = relabel_nodes(
                relabel_nodes(edges, "node", node_mapping), "other", node_mapping
            )
            canonical_edges = relabeled.where(not_self_loop).select(
                greatest(*_EDGE_COLUMNS), least(*_EDGE_COLUMNS)
            )
            edges = materialize_step(canonical_edges.toDF(*_EDGE_COLUMNS).distinct())


def relabel_nodes(df: FrameLike, column: str, labels: Materialized) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving nodes not in ``labels`` unchanged."""
    label_lookup = labels.reduced_to(labels.frame.toDF(column, "_new"))
    joined = lookup_join(df, label_lookup, [column], "left")
    return joined.withColumn(column, coalesce("_new", column)).drop("_new")


def _node_rank_struct(node_col: str, step: int) -> Column:
    rank = xxhash64(node_col, lit(step)) if step % 2 else col(node_col)
    return struct(rank.alias("rank"), col(node_col).alias("node"))
