"""Spearman's rank correlation, its significance tests, and Holm's correction.

These operators scan their input more than once and assign row IDs, so materialize it first.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    raise_error,
    rank,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from orderscope.functions.student_t import critical_value, two_sided_p_value
from orderscope.operators.joins import hot_keys_from_counts, salted_lookup
from orderscope.operators.ranks import (
    centered_rank,
    running_totals,
    materialize_range_slices,
)
from orderscope.operators.reshape import aggregate, aggregate_to_rows, explode_rows
from orderscope.sources.scratch import materialize

ALPHA = 0.05
CONFIDENCE = 0.95

# Round correlations within this tolerance of -1, 0 or 1 to remove floating-point error.
_RHO_TOLERANCE = 1e-12
_SLOPE_TOLERANCE = 1e-8


@dataclass(frozen=True, eq=False)
class Pair:
    """Two columns to correlate over rows that are non-null in both and satisfy `where`."""

    x: str
    y: str
    where: Column | None = None

    def covers_row(self) -> Column:
        both_not_null = isnotnull(self.x) & isnotnull(self.y)
        return both_not_null if self.where is None else both_not_null & self.where


def _rank_name(column: str, pair: str) -> str:
    return f"_rank_of_{column}_in_{pair}"


def _with_ranks(
    df: DataFrame, pairs: Mapping[str, Pair], by: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Return each row's `by` columns, `passthrough_cols` and centered ranks for every pair.

    Pairs include different rows, so a column's ranks vary by pair. To avoid duplicating the rows
    for each pair, every distinct value gets one count per pair, and the columns are unpivoted and
    ranked in a single sort. The ranks are attached with one join and pivoted back by row ID, so
    the query plan has the same shape for any number of columns.
    """
    pairs_by_column: dict[str, list[str]] = defaultdict(list)
    for name, pair in pairs.items():
        for column in dict.fromkeys((pair.x, pair.y)):
            pairs_by_column[column].append(name)
    tie_cols = [
        f"_ties_{index}" for index in range(max(map(len, pairs_by_column.values())))
    ]

    def build_entry(index: int, column: str) -> dict:
        pair_filters = (pairs[name].covers_row() for name in pairs_by_column[column])
        flags = dict(zip_longest(tie_cols, pair_filters, fillvalue=False))
        return {"_column": index, "_value": col(column).cast("double"), **flags}

    row_keys = ["_row", *by, *passthrough_cols]
    group_keys = [*by, "_column"]
    indexed_df = df.withColumn("_row", monotonically_increasing_id())
    entries = explode_rows(
        build_entry(index, column) for index, column in enumerate(pairs_by_column)
    )
    unpivoted_df = indexed_df.select(*row_keys, entries).dropna(subset=["_value"])
    tie_counts = {tie_col: count_if(tie_col) for tie_col in tie_cols}
    value_counts = aggregate(
        unpivoted_df, *group_keys, "_value", _rows=count("*"), **tie_counts
    )
    value_counts = materialize_range_slices(value_counts, *group_keys, "_value")
    rank_exprs = (
        centered_rank(tie_col).alias(f"{tie_col}_rank") for tie_col in tie_cols
    )
    cumulative_counts = running_totals(value_counts, ["_value"], tie_cols, group_keys)
    # Materialize so that Spark knows the size of the rank table and can broadcast it if small.
    ranks = materialize(cumulative_counts.select(*group_keys, "_value", *rank_exprs))
    hot_keys = hot_keys_from_counts(value_counts, "_value", "_rows")
    ranked_df = salted_lookup(
        unpivoted_df, ranks, "_value", spread_by="_row", hot=hot_keys, within=group_keys
    )
    pivot_aggs = {
        _rank_name(column, name): F.max(
            when((col("_column") == index) & col(tie_col), col(f"{tie_col}_rank"))
        )
        for index, (column, pair_names) in enumerate(pairs_by_column.items())
        for tie_col, name in zip(tie_cols, pair_names)
    }
    return aggregate(ranked_df, *row_keys, **pivot_aggs)


def _rank_columns(name: str, pair: Pair) -> tuple[Column, Column]:
    """Return a pair's two rank columns from `_with_ranks`, null for rows the pair excludes."""
    return col(_rank_name(pair.x, name)), col(_rank_name(pair.y, name))


def _pearson_from_sums(xy: Column, xx: Column, yy: Column) -> Column:
    """Compute Pearson's correlation from the sums of products of centered values."""
    rho = try_divide(xy, sqrt(xx * yy))
    return when(F.abs(rho - F.round(rho)) <= _RHO_TOLERANCE, F.round(rho)).otherwise(
        rho
    )


def rank_correlations(
    df: DataFrame, pairs: Mapping[str, Pair], by: Sequence[str] = ()
) -> DataFrame:
    """Return row count `n` and `rho` per group and `pair`; `rho` is null for a constant column."""

    def build_result_row(name: str, pair: Pair) -> dict:
        x, y = _rank_columns(name, pair)
        rho = _pearson_from_sums(F.sum(x * y), F.sum(x * x), F.sum(y * y))
        return {"pair": name, "x": pair.x, "y": pair.y, "n": count(x), "rho": rho}

    rows = [build_result_row(name, pair) for name, pair in pairs.items()]
    return aggregate_to_rows(_with_ranks(df, pairs, by), rows, by)


def spearman_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the rank correlation of every ordered pair of columns, dropping nulls pairwise."""
    upper_triangle = {
        f"{row}_{offset}": Pair(x, y)
        for row, x in enumerate(columns)
        for offset, y in enumerate(columns[row:])
    }
    symmetric_pairs = explode(array_distinct(array(array("x", "y"), array("y", "x"))))
    return (
        rank_correlations(df, upper_triangle)
        .withColumn("names", symmetric_pairs)
        .select(get("names", 0), get("names", 1), "n", "rho")
        .toDF("feature_x", "feature_y", "n", "rho")
    )


def spearman_test(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Run `spearman_tests` on a single pair of columns."""
    return spearman_tests(df, {"tested": Pair(x, y)}, by).drop("pair")


def spearman_tests(
    df: DataFrame, pairs: Mapping[str, Pair], by: Sequence[str] = ()
) -> DataFrame:
    """Return `n`, `rho` and a two-sided `p_value` per group and `pair`, assuming independent rows.

    `rho` and `p_value` are null if there are fewer than three rows or either column is constant.
    """
    correlations = rank_correlations(df, pairs, by)
    rho, dof = col("rho"), col("n") - 2
    t_stat = rho * sqrt(try_divide(dof, (1 - rho) * (1 + rho)))
    p_value = when(F.abs(rho) == 1, 0.0).otherwise(two_sided_p_value(t_stat, dof))
    results_df = correlations.select(*by, "pair", "n", when(dof > 0, rho).alias("rho"))
    return results_df.withColumn("p_value", p_value)


def clustered_spearman_test(
    df: DataFrame,
    x: str,
    y: str,
    cluster_col: str,
    confidence: float = CONFIDENCE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Run Spearman's test, allowing for dependence between rows in the same cluster.

    Rho is the least-squares slope of one standardized rank on the other, so the test uses that
    slope's cluster-robust standard error, with the usual small-sample correction and `clusters - 1`
    degrees of freedom. With a single cluster, the standard error, confidence interval and p-value
    are null. The job fails if the fitted slope differs from rho.

    Each `by` group is tested separately. If all of a group's cluster IDs are null, its rows are
    treated as independent and the p-value matches `spearman_test`.
    """
    pair = Pair(x, y)
    rank_x, rank_y = _rank_columns("tested", pair)
    rank_terms = {
        "x": rank_x,
        "y": rank_y,
        "xx": rank_x * rank_x,
        "xy": rank_x * rank_y,
        "yy": rank_y * rank_y,
    }
    cluster_sums = aggregate(
        _with_ranks(df.filter(pair.covers_row()), {"tested": pair}, by, cluster_col),
        *by,
        col(cluster_col).alias("cluster"),
        n=count("*"),
        **{name: F.sum(term) for name, term in rank_terms.items()},
    )
    n = col("n")
    num_clusters = col("clusters")
    rho = col("rho")
    sum_x, sum_y, xx, xy, yy = map(col, rank_terms)
    group_sums = aggregate(
        cluster_sums,
        *by,
        n=zeroifnull(F.sum(n)),
        clusters=count("*"),
        is_clustered=count("cluster") > 0,
        **{name: F.sum(name) for name in rank_terms},
        xy_xy=F.sum(xy * xy),
        xy_xx=F.sum(xy * xx),
        xx_xx=F.sum(xx * xx),
    ).withColumn("rho", when(n > 2, _pearson_from_sums(xy, xx, yy)))

    # A cluster's score is xy - slope * xx. Expand its square to avoid a second pass.
    slope = try_divide(n * xy - sum_x * sum_y, n * xx - sum_x * sum_x)
    sum_sq_scores = (
        col("xy_xy") - 2 * slope * col("xy_xx") + slope * slope * col("xx_xx")
    )
    correction = try_divide(num_clusters, num_clusters - 1) * try_divide(n - 1, n - 2)
    robust_se = sqrt(
        try_divide(correction * greatest(sum_sq_scores, lit(0.0)), xx * yy)
    )
    slope_differs = F.abs(slope * sqrt(try_divide(xx, yy)) - rho) > _SLOPE_TOLERANCE
    slope_check = when(
        slope_differs, raise_error("The fitted slope differs from Spearman's rho")
    )
    is_estimable = rho.isNotNull() & (num_clusters > 1)
    is_clustered = col("is_clustered")
    iid_se = sqrt(try_divide((1 - rho) * (1 + rho), n - 2))
    estimates_df = group_sums.select(
        *by,
        n,
        num_clusters,
        rho,
        slope_check.when(is_estimable, robust_se)
        .when(~is_clustered, iid_se)
        .alias("std_error"),
        when(is_clustered, num_clusters - 1).otherwise(n - 2).alias("degrees"),
    )

    std_error = col("std_error")
    dof = col("degrees")
    margin = std_error * critical_value(confidence, dof)
    p_value = two_sided_p_value(try_divide(rho, std_error), dof)
    return estimates_df.withColumns(
        {
            "ci_low": rho - margin,
            "ci_high": rho + margin,
            "p_value": when(std_error == 0, 0.0).otherwise(p_value),
        }
    ).drop("degrees")


def with_holm_correction(tests: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Apply Holm's correction to a family of tests, one per row. Null p-values are ignored."""
    window = Window.orderBy(asc_nulls_last("p_value"))
    multiplier = count("p_value").over(Window.partitionBy()) - rank().over(window) + 1
    scaled_df = tests.withColumn("p_value_holm", multiplier * col("p_value"))
    adjusted_p = least(F.max("p_value_holm").over(window), lit(1.0))
    return scaled_df.withColumn(
        "p_value_holm", when(isnotnull("p_value"), adjusted_p)
    ).withColumn("reject_h0_holm", col("p_value_holm") <= alpha)
