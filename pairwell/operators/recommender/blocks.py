"""Partition users into load-balanced blocks that share few model rows.

Each block needs a copy of the model rows for its users' items. With random partitioning, each block
needs much of the model, and replication grows with user count times catalogue size. Instead, users
are grouped by their *anchor*, the rated item with the most cells per rater. Anchors are sorted so
that related ones are adjacent, then range-partitioned into blocks of equal load.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    log,
    max_by,
    pmod,
    when,
    xxhash64,
)

from pairwell.operators.recommender.cooccurrence import on_diagonal
from pairwell.operators.recommender.ratings import count_item_raters
from pairwell.scale.joins import lookup_join
from pairwell.scale.pinning import Materialized, pin
from pairwell.scale.ranking import with_running_total


def model_row_stats(profiles: Materialized, model: Materialized) -> Materialized:
    """Return ``cells``, the strongest ``neighbour`` and ``raters`` per rated item in the model.

    The ``cells`` metric is the total cell count of these model rows.
    """
    rater_counts = pin(count_item_raters(profiles.frame))
    cells = lookup_join(
        model, rater_counts.renamed(item_id="other_id"), ["other_id"], "left"
    )
    # Break near-ties by popularity, so that related items choose the same neighbour.
    weighted_count = col("n") * log(2 + coalesce("raters", lit(0)))
    strength = when(on_diagonal(), float("-inf")).otherwise(weighted_count)
    row_stats = cells.groupBy("item_id").agg(
        count("*").alias("cells"), max_by("other_id", strength).alias("neighbour")
    )
    return pin(row_stats.join(rater_counts.hinted, "item_id"), cells=F.sum("cells"))


def assign_user_blocks(
    profiles: Materialized, row_stats: Materialized, n_blocks: int, rating_load: int
) -> Materialized:
    """Return ``(user_id, block)`` for users who rated an item in the ``model_row_stats`` output.

    A rating's load is ``rating_load`` plus its item's cells per rater. Each anchor gets a range
    sized by its users' total load and hashes them across it, so a popular anchor spans many blocks.
    """
    cells_per_rater = row_stats.frame.select(
        "item_id", (col("cells") / col("raters")).alias("share")
    )
    load = ceil(F.sum(col("share") + rating_load)).alias("load")
    users = pin(
        lookup_join(profiles, row_stats.reduced_to(cells_per_rater), ["item_id"])
        .groupBy("user_id")
        .agg(max_by("item_id", "share").alias("item_id"), load),
        load=F.sum("load"),
    )
    anchors = users.frame.groupBy("item_id").agg(F.sum("load").alias("stretch"))
    anchors = pin(anchors.join(_cluster_items(row_stats), "item_id")).frame
    anchor_ranges = with_running_total(
        anchors, ["family", "neighbour", "item_id"], col("stretch"), "end"
    )
    user_ranges = lookup_join(
        users, anchor_ranges.select("item_id", "stretch", "end"), ["item_id"]
    )
    position = col("end") - 1 - pmod(xxhash64("user_id"), "stretch")
    block = floor(position / (users.metrics["load"] or 1) * n_blocks).cast("int")
    return pin(user_ranges.select("user_id", block.alias("block")))


def _cluster_items(row_stats: Materialized) -> DataFrame:
    """Return ``(item_id, neighbour, family)``; ``family`` roughly clusters items by shared raters.

    Following strongest-neighbour edges quickly ends in a cycle of two mutual neighbours. The
    cluster label is the smaller of the item ids reached after two and three hops.
    """
    edges = row_stats.select("item_id", "neighbour")
    paths = edges
    for current_hop, next_hop in (("neighbour", "second"), ("second", "third")):
        paths = lookup_join(
            paths,
            edges.renamed(item_id=current_hop, neighbour=next_hop),
            [current_hop],
            "left",
        )
    return paths.select(
        "item_id", "neighbour", least("second", "third").alias("family")
    )
