"""Profile a table's completeness, key uniqueness and referential integrity. All counts are exact."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from orderscope.frames import Frames
from orderscope.functions.conditions import all_null, any_null
from orderscope.functions.numbers import percent
from orderscope.operators.joins import join_dimension
from orderscope.operators.reshape import (
    aggregate,
    aggregate_to_rows,
    merge_aggregates,
    union_all,
    union_labelled,
)
from orderscope.sources.scratch import materialize


def row_counts(tables: Frames) -> DataFrame:
    """Return the `row_count` of each named table."""
    counts = {name: aggregate(tables[name], row_count=count("*")) for name in tables}
    return union_labelled(counts, "table_name")


def null_profile(df: DataFrame) -> DataFrame:
    """Return the data type and the null and non-null counts of each column."""
    # Rename columns by position, since their names may contain dots or other special characters.
    renamed_df = df.toDF(*(f"column_{position}" for position in range(len(df.columns))))
    return aggregate_to_rows(
        renamed_df,
        (
            {
                "column_name": name,
                "total_rows": count("*"),
                "total_columns": len(df.columns),
                "non_null_count": count(column),
                "missing_count": count("*") - count(column),
                "missing_percent": percent(count("*") - count(column), count("*")),
                "data_type": dtype,
            }
            for column, (name, dtype) in zip(renamed_df.columns, df.dtypes)
        ),
    )


def table_overview(tables: Frames) -> DataFrame:
    """Return the `null_profile` of each named table."""
    return union_labelled(
        {name: null_profile(tables[name]) for name in tables}, "table_name"
    )


def content_profile(df: DataFrame) -> DataFrame:
    """Return per-column metrics that change if a copy loses, merges, trims or truncates a value."""
    return aggregate_to_rows(
        df,
        (
            {
                "column_name": name,
                "total_rows": count("*"),
                "null_values": count_if(isnull(name)),
                "distinct_values": count_distinct(name),
                "text_chars": (
                    zeroifnull(F.sum(length(name))) if dtype == "string" else lit(None)
                ).cast("long"),
            }
            for name, dtype in df.dtypes
        ),
    )


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their row count in `copies`. Nulls compare equal."""
    return aggregate(df, *key, copies=count("*")).filter(col("copies") > 1)


def find_duplicate_candidates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, plus rare false positives from hash collisions.

    For a key expected to be unique, this shuffles eight bytes per row instead of the key itself.
    """
    hashed_df = df.withColumn("_hash", xxhash64(*key))
    duplicate_hashes_df = materialize(
        repeated_keys(hashed_df, ["_hash"]).select("_hash")
    )
    if duplicate_hashes_df.isEmpty():
        return df.limit(0)
    return join_dimension(hashed_df, duplicate_hashes_df, "_hash", "left_semi").drop(
        "_hash"
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Count exact duplicate rows, excluding the first occurrence of each."""
    duplicate_count = zeroifnull(F.sum(col("copies") - 1))
    return aggregate(repeated_keys(df, df.columns), duplicate_rows=duplicate_count)


def key_profile(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return null and uniqueness metrics for `key`, along with the table's `duplicate_rows`.

    Identical rows have identical keys, so full rows are shuffled only for duplicate keys.
    """
    duplicate_keys_df = materialize(
        repeated_keys(find_duplicate_candidates(df, key), key)
    )
    metrics_df = merge_aggregates(
        aggregate(df, total_rows=count("*"), null_key_rows=count_if(any_null(key))),
        aggregate(
            duplicate_keys_df.dropna(),
            duplicate_key_rows=zeroifnull(F.sum(col("copies") - 1)),
        ),
        duplicate_rows(
            join_dimension(df, duplicate_keys_df, key, "left_semi", match_nulls=True)
        ),
    )
    distinct_count = (
        col("total_rows") - col("null_key_rows") - col("duplicate_key_rows")
    )
    return metrics_df.withColumn("distinct_keys", distinct_count)


def orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null child keys that are missing from the parent."""
    return (
        _key_counts(child_df, parent_df, key)
        .filter(col("parents") == 0)
        .select(key)
        .dropna()
    )


def relationship_profile(
    child_df: DataFrame, parent_df: DataFrame, key: str, null_is_a_key: bool = False
) -> DataFrame:
    """Measure referential integrity between a child table and its parent, in both directions.

    With `null_is_a_key`, null is treated as a key value that matches only another null.
    """
    is_valid_key = lit(True) if null_is_a_key else isnotnull(key)
    has_children = col("children") > 0
    is_orphan = col("parents") == 0
    return aggregate(
        _key_counts(child_df, parent_df, key),
        child_rows=zeroifnull(F.sum("children")),
        unique_child_keys=count_if(is_valid_key & has_children),
        unmatched_child_keys=count_if(is_valid_key & is_orphan),
        parent_keys_without_child=count_if(is_valid_key & ~has_children),
        unmatched_child_rows=zeroifnull(
            F.sum(when(is_orphan | ~is_valid_key, col("children")))
        ),
    )


def _key_counts(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Count rows per key on each side. Unlike a join, this aggregates hot keys before the shuffle."""
    keys_df = union_all(
        df.select(key, lit(is_child).alias("is_child"))
        for df, is_child in ((child_df, True), (parent_df, False))
    )
    is_child = col("is_child")
    return aggregate(
        keys_df, key, children=count_if(is_child), parents=count_if(~is_child)
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the `frequency` of each non-null value."""
    return aggregate(df.dropna(subset=[column]), column, frequency=count("*"))


def fanout_profile(df: DataFrame, key: str) -> DataFrame:
    """Measure potential join fan-out: the number of duplicate keys and the maximum rows per key."""
    return aggregate(
        value_counts(df, key),
        distinct_keys=count("*"),
        repeated_keys=count_if(col("frequency") > 1),
        max_rows_per_key=F.max("frequency"),
    )


def joint_null_counts(
    df: DataFrame, column_groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """For each named group of columns, count the rows in which all of them are null."""
    return aggregate_to_rows(
        df,
        (
            {
                "field_group": name,
                "total_rows": count("*"),
                "all_missing_rows": count_if(all_null(columns)),
            }
            for name, columns in column_groups.items()
        ),
    )


def column_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct count and, for numeric columns, the minimum and maximum."""

    def build_column_stats(name: str) -> dict:
        is_numeric = isinstance(df.schema[name].dataType, NumericType)
        numeric_value = (col(name) if is_numeric else lit(None)).cast("double")
        return {
            "column_name": name,
            "min_value": F.min(numeric_value),
            "max_value": F.max(numeric_value),
            "distinct_values": count_distinct(name),
        }

    return aggregate_to_rows(df, map(build_column_stats, columns))


def dependency_violations(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Count functional dependency violations per column: keys with multiple non-null values."""
    distinct_df = df.select(key, *columns).dropna(subset=[key]).distinct()
    violation_flags_df = aggregate(
        distinct_df, key, **{name: F.min(name) < F.max(name) for name in columns}
    )
    return aggregate_to_rows(
        violation_flags_df,
        (
            {
                "column_name": name,
                "total_keys": count("*"),
                "violating_keys": count_if(name),
            }
            for name in columns
        ),
    )
