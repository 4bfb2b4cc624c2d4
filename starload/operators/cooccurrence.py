"""Exact item co-occurrence statistics for baskets of any size.

All functions take *memberships*: distinct ``basket`` and ``item`` ids, with the basket's ``size``.

Only small baskets are expanded into pairs within a single task, so the work per row is bounded by a constant. Each
item's largest baskets are *deferred*: they are never expanded, only probed for partners found in other baskets. The
remaining large baskets are split into blocks and distributed across the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from starload.operators.dedup import top_per_group
from starload.operators.joins import join_lookup, find_hot_keys, salted_join, spread
from starload.operators.unions import union_all
from starload.scratch import Iteration, materialize

BLOCK_SIZE = 128
CHECKPOINT_INTERVAL = 5
LINKS_PER_TASK = 1_000_000

PAIR_COLUMNS = ["item", "partner"]


def find_frequent_pairs(
    memberships: DataFrame, min_baskets: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return pairs ``item < partner`` that co-occur in at least ``min_baskets`` baskets, with their ``baskets`` count.

    Items below that threshold are pruned before pair generation. Any frequent pair still co-occurs in at least one
    basket after the item's ``min_baskets - 1`` largest baskets are deferred.
    """
    frequent_memberships = materialize(
        filter_frequent_memberships(memberships, min_baskets)
    )
    large_baskets = frequent_memberships.filter(col("size") > block_size)
    pairs = _small_basket_pairs(frequent_memberships, block_size, ascending=True)
    if large_baskets.isEmpty():
        pair_counts = pairs.groupBy(*PAIR_COLUMNS).agg(F.count("*").alias("baskets"))
    else:
        deferred_baskets = _largest_baskets(large_baskets, min_baskets - 1)
        pairs = pairs.unionByName(
            _large_basket_pairs(
                large_baskets, deferred_baskets, block_size, ascending=True
            )
        )
        candidate_counts = materialize(
            pairs.groupBy(*PAIR_COLUMNS).agg(F.count("*").alias("baskets"))
        )
        deferred_matches = _filter_by_basket_membership(
            candidate_counts, deferred_baskets, large_baskets, "semi"
        )
        partial_counts = union_all(
            [
                candidate_counts,
                deferred_matches.select(*PAIR_COLUMNS, lit(1).alias("baskets")),
            ]
        )
        pair_counts = partial_counts.groupBy(*PAIR_COLUMNS).agg(
            F.sum("baskets").alias("baskets")
        )
    return pair_counts.filter(col("baskets") >= min_baskets)


def filter_frequent_memberships(memberships: DataFrame, min_baskets: int) -> DataFrame:
    """Keep memberships of items in at least ``min_baskets`` multi-item baskets. Basket sizes become upper bounds."""
    multi_item_baskets = memberships.filter(col("size") > 1).select(
        "basket", "item", "size"
    )
    frequent_items = (
        multi_item_baskets.groupBy("item")
        .count()
        .filter(col("count") >= min_baskets)
        .select("item")
    )
    return join_lookup(
        multi_item_baskets, frequent_items, ["item"], "semi", spread_by="basket"
    )


def count_partners(memberships: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Count the distinct ``partners`` of each item that shares a basket.

    All other members of an item's largest basket are partners, so only partners outside it need to be enumerated.
    """
    large_baskets = memberships.filter(col("size") > block_size)
    small_basket_pairs = _small_basket_pairs(memberships, block_size)
    if large_baskets.isEmpty():
        return (
            small_basket_pairs.distinct()
            .groupBy("item")
            .agg(F.count("*").alias("partners"))
        )
    deferred_baskets = _largest_baskets(large_baskets, 1)
    distinct_pairs = materialize(
        small_basket_pairs.unionByName(
            _large_basket_pairs(large_baskets, deferred_baskets, block_size)
        ).distinct()
    )
    unmatched_pairs = _filter_by_basket_membership(
        distinct_pairs, deferred_baskets, large_baskets, "anti"
    )
    partial_counts = unmatched_pairs.select("item", lit(1).alias("partners")).union(
        deferred_baskets.select("item", col("size") - 1)
    )
    return partial_counts.groupBy("item").agg(F.sum("partners").alias("partners"))


def page_rank(
    memberships: DataFrame,
    iterations: int,
    damping: float,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute each item's PageRank ``score`` on the co-occurrence graph, weighting edges by shared basket count.

    Large baskets are never expanded into pairwise edges. Each acts as an intermediate node that sums its members'
    contributions and sends the total to every member. A negative self-loop cancels each member's own contribution.
    """
    multi_item_baskets = memberships.filter(col("size") > 1)
    large_baskets = memberships.filter(col("size") > block_size)
    item_weights = materialize(
        multi_item_baskets.groupBy("item").agg(
            F.sum(col("size") - 1).alias("total_weight")
        )
    )
    item_count = max(item_weights.count(), 1)
    weighted_edges = join_lookup(
        _links(memberships, block_size),
        item_weights,
        ["item"],
        spread_by="target",
        keys_like=multi_item_baskets,
    )
    weight_share = col("weight") / col("total_weight")
    # Spark infers the not-null filter in all but the last iteration. Adding it lets them all reuse one edge shuffle.
    edges = materialize(
        weighted_edges.select("item", "target", "blocks", weight_share.alias("share"))
    ).filter("target IS NOT NULL")
    blocks = (
        None
        if large_baskets.isEmpty()
        else materialize(
            _split_into_blocks(large_baskets, block_size).withColumnRenamed(
                "basket", "target"
            )
        )
    )
    hot_keys = find_hot_keys(edges, ["item"]) if item_count > LINKS_PER_TASK else {}

    scores = item_weights.select("item", lit(1 / item_count).alias("score"))
    state = Iteration()
    for iteration in range(1, iterations + 1):
        scored_edges = salted_join(
            edges,
            scores.hint("shuffle_hash"),
            ["item"],
            "inner",
            hot=hot_keys,
            spread_by="target",
        )
        contributions = scored_edges.select(
            "target", "blocks", (col("score") * col("share")).alias("amount")
        )
        item_contributions = (
            contributions
            if blocks is None
            else _distribute_basket_contributions(contributions, blocks)
        )
        score = F.sum("amount") * damping + (1 - damping) / item_count
        scores = item_contributions.groupBy(col("target").alias("item")).agg(
            score.alias("score")
        )
        if iteration % CHECKPOINT_INTERVAL == 0:
            scores = state.advance(scores)
    return scores


def _links(memberships: DataFrame, block_size: int) -> DataFrame:
    """Build weighted edges from items to a ``target``: an item if ``blocks`` is 0, else a basket of that many blocks."""
    large_baskets = memberships.filter(col("size") > block_size)
    zero_blocks = lit(0)
    pair_counts = (
        _small_basket_pairs(memberships, block_size).groupBy(*PAIR_COLUMNS).count()
    )
    return (
        pair_counts.select("item", "partner", zero_blocks, "count")
        .union(large_baskets.select("item", "basket", _block_count(block_size), lit(1)))
        .union(large_baskets.select("item", "item", zero_blocks, lit(-1)))
        .toDF("item", "target", "blocks", "weight")
    )


def _distribute_basket_contributions(
    contributions: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Replace the contributions to each basket with one row per member carrying their sum."""
    # Block ids start at 1, so a direct contribution to an item gets block 0 and has no match in the join.
    block_ids = sequence(least("blocks", lit(1)), "blocks")
    target_items = when(col("blocks") == 0, array("target")).otherwise(col("members"))
    return (
        contributions.groupBy("target", "blocks")
        .agg(F.sum("amount").alias("amount"))
        .withColumn("block", explode(block_ids))
        .join(blocks, ["target", "block"], "left")
        .select(explode(target_items).alias("target"), "amount")
    )


def _small_basket_pairs(
    memberships: DataFrame, block_size: int, ascending: bool = False
) -> DataFrame:
    small_baskets = memberships.filter(col("size").between(2, block_size))
    basket_members = small_baskets.groupBy("basket").agg(
        collect_list("item").alias("members")
    )
    return _explode_partners(
        basket_members.select(explode("members").alias("item"), "members"), ascending
    )


def _large_basket_pairs(
    large_baskets: DataFrame,
    deferred_baskets: DataFrame,
    block_size: int,
    ascending: bool = False,
) -> DataFrame:
    block_ids = explode(sequence(lit(1), _block_count(block_size))).alias("block")
    replicated_items = large_baskets.join(
        deferred_baskets, ["basket", "item"], "left_anti"
    ).select("basket", "item", block_ids)
    blocks = _split_into_blocks(large_baskets, block_size).hint("merge")
    return _explode_partners(
        spread(replicated_items, "basket", "block").join(blocks, ["basket", "block"]),
        ascending,
    )


def _block_count(block_size: int) -> Column:
    return ceil(col("size") / block_size)


def _split_into_blocks(large_baskets: DataFrame, block_size: int) -> DataFrame:
    block_id = (pmod(xxhash64("item"), _block_count(block_size)) + 1).alias("block")
    return large_baskets.groupBy("basket", block_id).agg(
        collect_list("item").alias("members")
    )


def _explode_partners(items_with_members: DataFrame, ascending: bool) -> DataFrame:
    partners = (
        F.filter("members", lambda member: member > col("item"))
        if ascending
        else col("members")
    )
    return items_with_members.select("item", explode(partners).alias("partner")).filter(
        col("item") != col("partner")
    )


def _largest_baskets(large_baskets: DataFrame, count: int) -> DataFrame:
    return materialize(
        top_per_group(large_baskets, ["item"], [desc("size"), "basket"], count).drop(
            "place"
        )
    )


def _filter_by_basket_membership(
    pairs: DataFrame, deferred_baskets: DataFrame, large_baskets: DataFrame, how: str
) -> DataFrame:
    """Filter pairs by whether the partner is (``semi``) or is not (``anti``) in a deferred basket of the item."""
    basket_members = large_baskets.select("basket", col("item").alias("partner"))
    pairs_with_baskets = join_lookup(
        pairs, deferred_baskets, ["item"], spread_by="partner"
    )
    return join_lookup(
        pairs_with_baskets, basket_members, ["basket", "partner"], how, spread_by="item"
    )
