"""Detect communities of items that share more raters than expected from their popularity.

This is a parallel variant of the Louvain method (Blondel et al., 2008). Nodes move to the
neighbouring community with the largest modularity gain until modularity stops improving. Each
community is then contracted into one node and the process repeats on the smaller graph, until a
level produces no merges.
"""

import logging
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pairwell.operators.recommender.cooccurrence import CELL_KEY, on_diagonal
from pairwell.operators.recommender.graph import as_graph, with_degrees
from pairwell.scale.components import relabel_nodes
from pairwell.scale.joins import lookup_join, repeated_lookup
from pairwell.scale.pinning import Materialized, pin, step_tables

_log = logging.getLogger(__name__)

# Move only a fraction of the nodes per sweep, or two neighbours could swap communities forever.
_MOVE_FRACTION = 0.75


def find_communities(model: Materialized, min_gain: float = 1e-4) -> DataFrame:
    """Return ``(item_id, community_id, n_items, inside_share)`` for every item in the model.

    ``community_id`` is the smallest item id in the community. ``inside_share`` is the fraction of
    an item's co-occurrences within its community, or null if it has none. The search stops when
    the combined modularity gain of all candidate moves is less than ``min_gain``.
    """
    graph = item_graph = as_graph(model)
    assignments = level_labels = _move_nodes(graph, min_gain)
    with step_tables(model.spark) as pin_step:
        while level_labels.metrics["merged"]:
            relabeled_edges = relabel_nodes(
                relabel_nodes(graph, "item_id", level_labels), "other_id", level_labels
            )
            graph = pin_step(
                relabeled_edges.groupBy(*CELL_KEY).agg(F.sum("n").alias("n"))
            )
            level_labels = _move_nodes(graph, min_gain)
            assignments = pin(
                relabel_nodes(assignments, "label", level_labels).select(
                    "item_id", "label"
                )
            )
    return _with_community_stats(assignments, item_graph)


def _move_nodes(graph: Materialized, min_gain: float) -> Materialized:
    """Run the Louvain local moving phase to convergence and return ``(item_id, label)``.

    Moves that each improve modularity can reduce it when combined, so the move fraction is halved
    after a sweep with no improvement. The node with the largest gain always moves, since that move
    alone is guaranteed to improve modularity.
    """
    nodes, edges = with_degrees(graph)
    total_degree = nodes.metrics["total"] or 1
    move_fraction = _MOVE_FRACTION
    best_modularity = -1.0
    state = nodes.reduced_to(nodes.frame.withColumn("label", col("item_id")))
    with (
        repeated_lookup(
            edges, "other_id", "item_id", nodes.rows, words_per_source=2
        ) as join_edges,
        step_tables(graph.spark) as pin_step,
    ):
        for sweep in count():
            moves = pin_step(
                _best_moves(state, join_edges, total_degree),
                modularity=coalesce(F.sum("held") / total_degree, lit(0.0)),
                promise=coalesce(2 * F.sum("gain") / total_degree, lit(0.0)),
                keenest=F.max(struct("gain", "item_id"))["item_id"],
            )
            modularity, potential_gain = (
                moves.metrics["modularity"],
                moves.metrics["promise"],
            )
            _log.info(
                "%d nodes, sweep %d: modularity %.6f", nodes.rows, sweep, modularity
            )
            if potential_gain < min_gain:
                n_merged = count_if(col("item_id") != col("label"))
                return pin(moves.frame.select("item_id", "label"), merged=n_merged)
            if modularity <= best_modularity:
                move_fraction /= 2
            best_modularity = max(best_modularity, modularity)
            is_sampled = (
                pmod(xxhash64("item_id", lit(sweep)), 2**20) < move_fraction * 2**20
            )
            should_move = is_sampled | (col("item_id") == moves.metrics["keenest"])
            label = (
                when(should_move, col("best")).otherwise(col("label")).alias("label")
            )
            state = nodes.reduced_to(moves.frame.select("item_id", "degree", label))


def _best_moves(
    state: Materialized, join_edges: Callable[[DataFrame], DataFrame], total_degree: int
) -> DataFrame:
    """Find each node's ``best`` community and the ``gain`` of moving there.

    ``held`` is the node's unnormalized contribution to the current modularity.
    """
    volumes = state.frame.groupBy("label").agg(F.sum("degree").alias("volume"))
    labels = state.select("item_id", "label").renamed(item_id="other_id")
    neighbours = join_edges(lookup_join(labels, state.reduced_to(volumes), ["label"]))
    candidates = neighbours.groupBy("item_id", "degree", "label", "volume").agg(
        F.sum(when(on_diagonal(), 0).otherwise(col("n"))).alias("weight"),
        F.sum(when(on_diagonal(), col("n"))).alias("loop"),
    )
    degree = col("degree")
    is_current = col("loop").isNotNull()
    volume_without_node = col("volume") - when(is_current, degree).otherwise(0)
    score = col("weight") - degree * (volume_without_node / total_degree)
    best = F.max(struct(score.alias("pull"), is_current, "label"))
    contribution = col("weight") + col("loop") - degree * (col("volume") / total_degree)

    def get_current(value: Column) -> Column:
        return F.max(when(is_current, value))

    return candidates.groupBy("item_id", "degree").agg(
        get_current(col("label")).alias("label"),
        best["label"].alias("best"),
        (best["pull"] - get_current(score)).alias("gain"),
        get_current(contribution).alias("held"),
    )


def _with_community_stats(
    assignments: Materialized, item_graph: Materialized
) -> DataFrame:
    communities = assignments.frame.groupBy("label").agg(
        F.min("item_id").alias("community_id"), F.count("*").alias("n_items")
    )
    edges = lookup_join(
        relabel_nodes(item_graph, "other_id", assignments), assignments, ["item_id"]
    )
    internal_weight = F.sum(when(col("other_id") == col("label"), col("n")))
    internal_fractions = edges.groupBy("item_id", "label").agg(
        try_divide(internal_weight, F.sum("n")).alias("inside_share")
    )
    item_stats = lookup_join(internal_fractions, communities, ["label"])
    return item_stats.select("item_id", "community_id", "n_items", "inside_share")
