"""Statistics for distribution charts, computed over the full dataset.

These operators read their input more than once; materialize it first if it is costly to compute.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    skewness,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from orderscope.functions.conditions import all_of
from orderscope.operators.joins import join_dimension
from orderscope.operators.percentiles import Percentile, median, percentiles, summarize
from orderscope.operators.reshape import (
    aggregate,
    aggregate_to_rows,
    constant_rows,
    explode_rows,
    union_labelled,
)
from orderscope.sources.scratch import materialize

# Maps each column to its lower and upper percentile bounds, as fractions.
Bounds = Mapping[str, tuple[float, float]]

# Oversampling to twice the sample size plus this many rows limits the shortfall risk to 1e-80.
_EXTRA_CANDIDATES = 200


def sample_skewness(column: str) -> Column:
    """Return an aggregate for bias-corrected skewness: null below 3 values, 0 if constant."""
    n = count(column).cast("double")
    adjusted = try_divide(skewness(column) * sqrt(n * (n - 1)), n - 2)
    return when(n >= 3, when(F.min(column) == F.max(column), 0.0).otherwise(adjusted))


def describe(
    df: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int] = (25, 50, 75),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return count, moments, min, max and exact percentiles per column, named in `feature`."""

    def build_stats(column: str) -> dict[str, Column | Percentile]:
        return {
            "n": count(column),
            "mean": avg(column),
            "std": stddev_samp(column) * (F.min(column) < F.max(column)).cast("int"),
            "min": F.min(column),
            **{
                f"p{percent}": Percentile(column, percent / 100) for percent in percents
            },
            "max": F.max(column),
            "skewness": sample_skewness(column),
        }

    aggs, rows = {}, []
    for column in columns:
        stats = build_stats(column)
        aggs.update({f"{name}_of_{column}": value for name, value in stats.items()})
        rows.append(
            {"feature": column, **{name: col(f"{name}_of_{column}") for name in stats}}
        )
    numeric_df = df.select(*by, *(col(column).cast("double") for column in columns))
    return summarize(numeric_df, *by, **aggs).select(*by, explode_rows(rows))


def tail_counts(df: DataFrame, cutoffs: Mapping[str, float | None]) -> DataFrame:
    """Count the rows strictly above each column's cutoff, returning one row per `feature`."""
    return aggregate_to_rows(
        df,
        (
            {"feature": column, "rows_above": count_if(col(column) > lit(cutoff))}
            for column, cutoff in cutoffs.items()
        ),
    )


def within_percentiles(df: DataFrame, bounds: Bounds) -> dict[str, Column]:
    """Return a condition per column matching values within its percentile bounds, inclusive."""
    percentile_specs = {
        f"{side}_{column}": Percentile(column, fraction)
        for column, fractions in bounds.items()
        for side, fraction in zip(("low", "high"), fractions)
    }
    cutoffs = percentiles(df, **percentile_specs).first()
    return {
        column: col(column).between(cutoffs[f"low_{column}"], cutoffs[f"high_{column}"])
        for column in bounds
    }


def trim_to_percentiles(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Keep the rows within all percentile bounds. Cutoffs are computed before any filtering."""
    return df.filter(all_of(within_percentiles(df, bounds).values()))


def histograms(df: DataFrame, series: Mapping[str, Column], num_bins: int) -> DataFrame:
    """Compute an equal-width histogram over the range of each series, including empty bins.

    The last bin includes its upper edge. A constant series is given a range of 1.
    """
    values = {name: value.cast("double") for name, value in series.items()}
    min_max = aggregate(
        df,
        **{name: struct(F.min(value), F.max(value)) for name, value in values.items()},
    ).first()
    ranges, bin_exprs = [], []
    for index, (name, value) in enumerate(values.items()):
        low, high = (lit(bound).cast("double") for bound in min_max[name])
        padding = when(low == high, 0.5).otherwise(0.0)
        low, high = low - padding, high + padding
        ranges.append({"index": index, "series": name, "low": low, "width": high - low})
        bin_exprs.append(floor(num_bins * (value - low) / (high - low)).cast("int"))
    bin_counts = aggregate(
        df.select(posexplode(array(*bin_exprs)).alias("index", "bin")).dropna(),
        "index",
        least("bin", lit(num_bins - 1)).alias("bin"),
        rows=count("*"),
    )
    bins_df = constant_rows(df.sparkSession, ranges).dropna()
    bins_df = bins_df.withColumn("bin", explode(sequence(lit(0), lit(num_bins - 1))))
    return bins_df.join(bin_counts, ["index", "bin"], "left").select(
        "series",
        "bin",
        (col("low") + col("bin") * col("width") / num_bins).alias("bin_low"),
        (col("low") + (col("bin") + 1) * col("width") / num_bins).alias("bin_high"),
        zeroifnull("rows").alias("rows"),
    )


def _iqr_fences() -> tuple[Column, Column]:
    """Return the outlier fences, 1.5 interquartile ranges (IQR) below `q1` and above `q3`."""
    margin = 1.5 * (col("q3") - col("q1"))
    return col("q1") - margin, col("q3") + margin


def box_outliers(df: DataFrame, column: str) -> DataFrame:
    """Return the rows strictly outside the IQR fences, with their `side` and both fences."""
    quartiles = percentiles(
        df, q1=Percentile(column, 0.25), q3=Percentile(column, 0.75)
    )
    low, high = (
        lit(fence).cast("double") for fence in quartiles.select(*_iqr_fences()).first()
    )
    side = when(col(column) < low, "low").otherwise("high")
    outliers_df = df.filter(~col(column).between(low, high))
    return outliers_df.withColumns(
        {"side": side, "lower_fence": low, "upper_fence": high}
    )


def box_statistics(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute the quartiles, whiskers within 1.5 IQR and outlier count for each group."""
    value = col(column)
    values_df = df.select(*by, value.cast("double")).filter(value.isNotNull())
    quartiles = percentiles(
        values_df,
        *by,
        q1=Percentile(column, 0.25),
        median=median(column),
        q3=Percentile(column, 0.75),
    )
    low, high = _iqr_fences()
    return aggregate(
        join_dimension(values_df, materialize(quartiles), by, match_nulls=True),
        *by,
        n=count("*"),
        q1=F.max("q1"),
        median=F.max("median"),
        q3=F.max("q3"),
        whisker_low=F.min(least("q1", when(value >= low, value))),
        whisker_high=F.max(greatest("q3", when(value <= high, value))),
        outliers=count_if(~value.between(low, high)),
    )


def largest(df: DataFrame, column: str, key: Sequence[str], n: int) -> DataFrame:
    """Return the top `n` rows by non-null `column` with their `position`; `key` breaks ties."""
    sort_cols = [desc(column), *key]
    top_df = df.dropna(subset=[column]).orderBy(*sort_cols).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("position"), "*"
    )


def top_rows_per_column(
    df: DataFrame, columns: Sequence[str], key: Sequence[str], n: int
) -> DataFrame:
    """Return the top `n` rows for each column, with its name in `feature` and its `value`."""
    top_rows = {
        column: largest(df, column, key, n).withColumn(
            "value", col(column).cast("double")
        )
        for column in columns
    }
    return union_labelled(top_rows, "feature")


def sample_rows(
    df: DataFrame, key: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Return a uniform sample of exactly `sample_size` rows, or all rows if there are fewer.

    Selects the rows with the smallest hashes of their unique `key`, so the sample is independent of
    partitioning and row order. Rows whose hash is far too large to qualify are filtered out first;
    otherwise every task would send `sample_size` rows to the task that applies the global limit.
    """
    key_hash = xxhash64(lit(seed), *key)
    candidate_fraction = (2 * sample_size + _EXTRA_CANDIDATES) / max(df.count(), 1)
    candidates = df.filter(key_hash / 2.0**64 + 0.5 <= candidate_fraction)
    return candidates.orderBy(key_hash, *key).limit(sample_size)
