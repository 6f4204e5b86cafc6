"""Graph algorithms over the ratings: connected components, PageRank and k-core."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, first, greatest, lit, when

from pairwell.operators.recommender.cooccurrence import CELL_KEY, on_diagonal
from pairwell.operators.recommender.ratings import USER_ITEM_KEY, ratings_of
from pairwell.scale.components import label_connected_components
from pairwell.scale.joins import lookup_join, repeated_lookup
from pairwell.scale.pinning import Materialized, pin

# Number of iterations between checkpoints, which truncate the lineage.
_STEPS_PER_CHECKPOINT = 5


def as_graph(model: Materialized) -> Materialized:
    """Convert the model to weighted edges, keeping zero-weight self-loops to retain every item."""
    weight = when(on_diagonal(), 0).otherwise(col("n"))
    return model.reduced_to(model.frame.withColumn("n", weight))


def with_degrees(graph: Materialized) -> tuple[Materialized, Materialized]:
    """Return nodes with their weighted ``degree``, and edges with that of their ``item_id``."""
    nodes = pin(
        graph.frame.groupBy("item_id").agg(F.sum("n").alias("degree")),
        total=F.sum("degree"),
        isolated=count_if(col("degree") == 0),
    )
    return nodes, pin(lookup_join(graph, nodes, ["item_id"]))


def connected_components(ratings: Materialized) -> DataFrame:
    """Find components of items linked by common raters; ``component_id`` is the smallest item id.

    Linking each of a user's items to that user's smallest item id gives the same components as
    linking all pairs, with only one edge per rating.
    """
    min_items = pin(
        ratings.frame.groupBy("user_id").agg(F.min("item_id").alias("other_id"))
    )
    edges = pin(
        lookup_join(ratings, min_items, ["user_id"]).select(*CELL_KEY).distinct()
    )
    user_counts = min_items.frame.groupBy(col("other_id").alias("item_id")).count()
    labels = label_connected_components(edges.renamed(item_id="node", other_id="other"))
    labelled_items = pin(
        labels.withColumnRenamed("node", "item_id").join(user_counts, "item_id", "left")
    )
    component_sizes = labelled_items.frame.groupBy("label").agg(
        F.min("item_id").alias("component_id"),
        F.count("*").alias("n_items"),
        F.sum("count").alias("n_users"),
    )
    return lookup_join(labelled_items, component_sizes, ["label"]).drop(
        "label", "count"
    )


def pagerank(model: Materialized, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank of each item, with edges weighted by co-occurrence count.

    The graph is symmetric, so dangling nodes have no incoming edges either. They all have the same
    rank, ``base``, so their mass can be redistributed without a global aggregation.
    """
    nodes, edges = with_degrees(as_graph(model))
    n_nodes = max(nodes.rows, 1)
    n_isolated = nodes.metrics["isolated"]
    base_rank = (1 - damping + damping * n_isolated * first("base")) / n_nodes
    incoming_rank = F.sum(col("centrality") * col("n") / greatest("degree", lit(1)))
    columns = ["item_id", "base", "centrality"]
    centrality = base_rank + damping * incoming_rank
    ranks = nodes.frame.select("item_id", lit(1 / n_nodes), lit(1 / n_nodes)).toDF(
        *columns
    )
    with repeated_lookup(
        edges, "item_id", "other_id", nodes.rows, words_per_source=2
    ) as join_edges:
        for step in range(1, iterations + 1):
            ranks = (
                join_edges(ranks)
                .groupBy("other_id")
                .agg(base_rank, centrality)
                .toDF(*columns)
            )
            if step % _STEPS_PER_CHECKPOINT == 0 or step == iterations:
                ranks = pin(ranks).frame
    return ranks.drop("base")


def k_core(ratings: Materialized, min_ratings: int) -> DataFrame:
    """Return the largest subset in which every user and item has at least ``min_ratings`` ratings.

    Users and items below the threshold are pruned alternately until none remain. Each iteration
    only decrements the affected counts; the ratings themselves are filtered once, after
    convergence.
    """
    is_sparse = col("count") < min_ratings
    counts = {key: pin(ratings.frame.groupBy(key).count()) for key in USER_ITEM_KEY}
    for step in count():
        key, other_key = USER_ITEM_KEY[step % 2], USER_ITEM_KEY[1 - step % 2]
        pruned_ids = pin(counts[key].frame.where(is_sparse).select(key))
        if pruned_ids.rows:
            decrements = lookup_join(ratings, pruned_ids, [key], "left_semi").select(
                other_key, lit(-1)
            )
            updated_counts = (
                counts[other_key]
                .frame.union(decrements)
                .groupBy(other_key)
                .agg(F.sum("count"))
            )
            # Previously pruned ids have no count row, so they sum to a negative and are dropped.
            remaining_counts = pin(
                updated_counts.toDF(other_key, "count").where(col("count") > 0)
            )
            counts = {key: counts[key].where(~is_sparse), other_key: remaining_counts}
        elif step:
            core_user_ratings = ratings_of(ratings, counts["user_id"].select("user_id"))
            core = lookup_join(
                core_user_ratings, counts["item_id"], ["item_id"], "left_semi"
            )
            return core.select(*USER_ITEM_KEY, "pref")
