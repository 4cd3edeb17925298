"""Partition token sets into families (clusters of similar sets) for `token_groups`.

The partitioning affects only the cost of the join, never which pairs it finds. A family is settled
if its members are known to be connected. Settled families have odd ids and all others have even ids.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    log,
    min_by,
    pmod,
    shiftleft,
    size,
    struct,
    when,
)

from orderscope.llm.stored import store
from orderscope.operators.joins import salted_lookup
from orderscope.operators.reshape import union_all

# Try another leader only if the previous one left at most this fraction of the load unmatched.
_LEADER_RETRY_THRESHOLD = 0.8


def prefix_tokens() -> Column:
    return F.slice("tokens", 1, col("probed"))


def is_unsettled(family_col: str) -> Column:
    return col(family_col) % 2 == 0


def leader_rank() -> Column:
    """Rank the most representative sets first: those in which even the rarest tokens are common."""
    mean_log_frequency = aggregate(
        F.slice("holders", 1, col("probed")), lit(0.0), lambda acc, n: acc + log(n)
    ) / (col("probed") + col("size") - size("tokens"))
    return shiftleft((-1000 * mean_log_frequency).cast("long"), 44) + pmod(
        "set_id", lit(2**44)
    )


def find_families(sets: DataFrame) -> DataFrame:
    """Assign each set a `family` based on the best-ranked set sharing one of its prefix tokens."""
    prefix_rows = sets.select(
        "node", "rank", "load", explode(prefix_tokens()).alias("token")
    )
    best_ranks = prefix_rows.groupBy("token").agg(F.min("rank").alias("best"))
    candidates = salted_lookup(
        prefix_rows, best_ranks, "token", spread_by="node"
    ).groupBy("node", "rank", "load")
    return store(candidates.agg((2 * F.min("best")).alias("family")))


def find_followers(
    sets: DataFrame, families: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return edges from sets (`node`) to leaders (`other`) in families that span multiple groups.

    The most representative member is the first leader. Further leaders are chosen the same way from
    the unmatched members, as long as each iteration reduces the load enough. A set follows at most
    one leader, and a leader follows itself.
    """
    family_loads = families.groupBy("family").agg(F.sum("load").alias("groups"))
    large_families = family_loads.filter(col("groups") > 1)
    members = store(
        salted_lookup(families, large_families, "family", "left_semi", spread_by="node")
    )
    unmatched = store(members.join(sets.select("node", "size", "tokens"), "node"))
    unmatched = unmatched.withColumn("groups_before", lit(math.inf))
    edge_dfs = []
    while not edge_dfs or not unmatched.isEmpty():
        compared = store(_compare_with_leaders(unmatched, threshold))
        edge_dfs.append(compared.select("node", "other").dropna())
        unmatched = compared.filter(isnull("other")).drop("other")
    return union_all(edge_dfs)


def assign_follower_families(families: DataFrame, followers: DataFrame) -> DataFrame:
    """Reassign each leader's followers to their own settled family."""
    family = coalesce(col("other").bitwiseOR(1), "family").alias("family")
    return store(
        families.join(followers, "node", "left").select("node", "load", family)
    )


def _compare_with_leaders(unmatched: DataFrame, threshold: Fraction) -> DataFrame:
    """Select a leader for each eligible family and compare that family's members against it.

    Matching members get the leader's id in `other` and null `tokens`. Other families are dropped.
    """
    family_stats = unmatched.groupBy("family").agg(
        min_by(struct("node", "size", "tokens"), struct("rank", "node")).alias(
            "leader"
        ),
        F.sum("load").alias("groups"),
        (F.max("groups_before") * _LEADER_RETRY_THRESHOLD).alias("limit"),
    )
    eligible_families = family_stats.filter(
        (col("groups") > 1) & (col("groups") <= col("limit"))
    )
    overlap = size(array_intersect("tokens", "leader.tokens")).cast("long")
    size_sum = col("size").cast("long") + col("leader.size")
    is_similar = (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )
    leader = col("leader.node")
    compared = salted_lookup(
        unmatched, eligible_families, "family", spread_by="node"
    ).withColumn("other", when((col("node") == leader) | is_similar, leader))
    return compared.select(
        *("node", "rank", "load", "family", "size", "other"),
        when(isnull("other"), col("tokens")).alias("tokens"),
        col("groups").alias("groups_before"),
    )
