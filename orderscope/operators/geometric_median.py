"""Compute each group's geometric median, the 2D point minimizing total distance to its points.

Small groups are solved within a single task. Large groups are hash-partitioned into shards; the
mean of the shard medians gives a close initial estimate, which is refined iteratively over all
points. In both cases, iteration stops once a center is provably within `weiszfeld.TOLERANCE` or no
step improves it.
"""

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    pandas_udf,
    pmod,
    sqrt,
    struct,
    xxhash64,
)

from orderscope.operators import weiszfeld
from orderscope.operators.joins import find_hot_keys, is_broadcastable, salted_lookup
from orderscope.operators.reshape import aggregate, explode_rows, union_all
from orderscope.sources.scratch import materialize

SHARD_POINTS = 20_000

# Each iteration tries these multiples of the step to converge faster where the objective is flat.
_STEP_MULTIPLIERS = (1, 8, 64, 512)

# Pickle the solver by value so that this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(weiszfeld)


def geometric_medians(df: DataFrame, key: str, x: str, y: str) -> DataFrame:
    """Compute the geometric median of each key's distinct, non-null points.

    Returns one row per key with the number of `points`, `center_x`, `center_y` and
    `total_distance`.
    """
    points = materialize(df.select(key, x, y).toDF(key, "x", "y").dropna().distinct())
    shard_counts = aggregate(points, key, shards=ceil(count("*") / SHARD_POINTS))
    large_groups = materialize(shard_counts.where(col("shards") > 1))
    shard_id = pmod(xxhash64("x", "y"), "shards")
    sharded_df = _join_groups(points, large_groups, key, "left").withColumn(
        "shard", shard_id
    )
    # Repartition first: partial aggregation with collect_list would not reduce the shuffle size.
    coordinate_lists = {axis: collect_list(axis) for axis in "xy"}
    shards = aggregate(
        sharded_df.repartition(key, "shard"), key, "shard", **coordinate_lists
    )
    shard_medians = materialize(
        shards.select(key, "shard", _solve_median_column("x", "y").alias("solution"))
    )
    results = [shard_medians.where(isnull("shard")).select(key, "solution.*")]
    trials = aggregate(
        shard_medians.where(isnotnull("shard")),
        key,
        center_x=avg("solution.center_x"),
        center_y=avg("solution.center_y"),
        extent=F.sum("solution.total_distance") / F.sum("solution.points"),
    ).withColumn("to_beat", lit(float("inf")))
    extent = col("extent")
    total_distance = col("total_distance")
    is_active = ~col("next.settled") & (total_distance < col("to_beat"))
    next_centers = [
        {
            f"center_{axis}": col(f"center_{axis}")
            + multiplier * extent * col(f"next.{axis}")
            for axis in "xy"
        }
        for multiplier in _STEP_MULTIPLIERS
    ]
    while not trials.isEmpty():
        best_centers = materialize(_select_best_center(points, trials, key))
        converged_df = best_centers.where(~is_active).withColumn(
            "total_distance", total_distance * extent
        )
        results.append(converged_df.select(*results[0].columns))
        trials = best_centers.where(is_active).select(
            key, explode_rows(next_centers), extent, total_distance.alias("to_beat")
        )
    return union_all(results)


def _join_groups(points: DataFrame, groups: DataFrame, key: str, how: str) -> DataFrame:
    """Join `points` to `groups` on `key`, salting hot keys unless `groups` can be broadcast."""
    hot_keys = [] if is_broadcastable(groups) else find_hot_keys(points, key)
    hashed_df = points.withColumn("_point", xxhash64("x", "y"))
    return salted_lookup(
        hashed_df, groups, key, how, spread_by="_point", hot=hot_keys
    ).drop("_point")


def _select_best_center(points: DataFrame, trials: DataFrame, key: str) -> DataFrame:
    """Return each key's trial center with the smallest total distance, and its `next` step.

    Distances and steps are normalized by the key's `extent`.
    """
    dx, dy = ((col(axis) - col(f"center_{axis}")) / col("extent") for axis in "xy")
    distance = sqrt(dx * dx + dy * dy)
    weight = 1 / greatest(distance, lit(weiszfeld.MIN_DISTANCE))
    nearest = F.min(struct(distance, dx.alias("x"), dy.alias("y")))
    sums = aggregate(
        _join_groups(points, trials, key, "inner"),
        key,
        "center_x",
        "center_y",
        "extent",
        "to_beat",
        points=count("*"),
        total_distance=F.sum(distance),
        weight=F.sum(weight),
        pull_x=F.sum(dx * weight),
        pull_y=F.sum(dy * weight),
        offset_x=F.sum(dx),
        offset_y=F.sum(dy),
        nearest_x=nearest["x"],
        nearest_y=nearest["y"],
    )
    best_centers = aggregate(
        sums, key, sums=min_by(struct(*sums.columns[1:]), "total_distance")
    )
    return best_centers.select(
        key, "sums.*", _weiszfeld_step_column("sums").alias("next")
    )


def _solve_median_column(xs_col: str, ys_col: str) -> Column:
    @pandas_udf("points long, center_x double, center_y double, total_distance double")
    def solve(x: pd.Series, y: pd.Series) -> pd.DataFrame:
        group_sizes = x.map(len).to_numpy()
        # Sort the points so that floating-point results do not depend on input order.
        points = np.concatenate(
            [np.sort(real + 1j * imaginary) for real, imaginary in zip(x, y)]
        )
        centers, totals = weiszfeld.solve_medians(points, group_sizes)
        solutions = {
            "center_x": centers.real,
            "center_y": centers.imag,
            "total_distance": totals,
        }
        return pd.DataFrame({"points": group_sizes, **solutions})

    return solve(xs_col, ys_col)


def _weiszfeld_step_column(sums: str) -> Column:
    @pandas_udf("settled boolean, x double, y double")
    def compute_step(sums: pd.DataFrame) -> pd.DataFrame:
        scalars = [
            sums[name].to_numpy() for name in ("points", "total_distance", "weight")
        ]
        vectors = [
            (sums[f"{name}_x"] + 1j * sums[f"{name}_y"]).to_numpy()
            for name in ("pull", "offset", "nearest")
        ]
        converged, steps = weiszfeld.weiszfeld_step(*scalars, *vectors)
        return pd.DataFrame({"settled": converged, "x": steps.real, "y": steps.imag})

    return compute_step(sums)
