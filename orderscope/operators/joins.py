"""Skew-resistant joins and joins that validate key cardinality."""

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    desc,
    explode,
    first,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    when,
)

from orderscope.functions.conditions import is_in_null_safe
from orderscope.operators.traits import get_table_metadata

SALTS = 4096

# Approximate row threshold for a hot key. Only the hottest get all salts, which limits replication.
HOT_KEY_ROWS = 100_000
FULLY_SALTED_KEYS = 100
_SAMPLE_ROWS_PER_HOT_KEY = 50
_BYTES_PER_ROW = 32
_HOT_KEY_CACHE: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join `rows` many-to-one to a `dimension` that has one row per key.

    No broadcast is forced. Spark broadcasts the dimension if it is small enough; otherwise adaptive
    query execution (AQE) splits skewed partitions across tasks. AQE can only do so if the join
    shares no shuffle with an adjacent aggregate or join. Joining on both the key and its hash
    guarantees that, wherever the join appears in the plan.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    dimension_aliases = {key: f"_dimension_{key}" for key in join_keys}
    key_conditions = [
        col(key).eqNullSafe(col(alias)) if match_nulls else col(key) == col(alias)
        for key, alias in dimension_aliases.items()
    ]
    hash_condition = F.hash(*join_keys) == F.hash(*dimension_aliases.values())
    joined_df = rows.join(
        dimension.withColumnsRenamed(dimension_aliases),
        [*key_conditions, hash_condition],
        how,
    )
    return joined_df.drop(*dimension_aliases.values())


def max_hot_keys(spark: SparkSession) -> int:
    """Return the most keys worth salting. Any further key has fewer rows than an average task."""
    return max(FULLY_SALTED_KEYS, spark._jconf.numShufflePartitions())


def find_hot_keys(table: DataFrame, key: str) -> list:
    """Return a column's hot keys, most frequent first. A missed key only affects performance.

    Published tables carry their common values in their metadata. Other tables are sampled once per
    column, unless they are too small to cause a straggler task or must not be read yet.
    """
    metadata = get_table_metadata(table)
    if key in metadata.common_values or not metadata.searchable:
        return [
            value
            for value, count in metadata.common_values.get(key, ())
            if count >= HOT_KEY_ROWS
        ]
    table_cache = _HOT_KEY_CACHE.setdefault(table, {})
    cache_key = (key, HOT_KEY_ROWS)
    if cache_key not in table_cache:
        is_small = estimated_bytes(table) < HOT_KEY_ROWS * _BYTES_PER_ROW
        table_cache[cache_key] = [] if is_small else _sample_hot_keys(table, key)
    return table_cache[cache_key]


def may_be_skewed(table: DataFrame, key: str) -> bool:
    """Return whether a column has a hot key, or might have one because it cannot be sampled."""
    return bool(find_hot_keys(table, key)) or not get_table_metadata(table).searchable


def hot_keys_from_counts(counts: DataFrame, key: str, rows: str) -> list:
    """Return the hot keys from materialized per-key counts, where `rows` names the count column."""
    hot_keys_df = counts.filter(col(rows) >= HOT_KEY_ROWS).orderBy(desc(rows))
    return [
        row[key]
        for row in hot_keys_df.select(key).take(max_hot_keys(counts.sparkSession))
    ]


def is_broadcastable(dimension: DataFrame) -> bool:
    """Return whether a table fits Spark's auto-broadcast threshold, making join skew irrelevant."""
    return (
        estimated_bytes(dimension)
        <= dimension.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimated_bytes(table: DataFrame) -> int:
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _sample_hot_keys(table: DataFrame, key: str) -> list:
    sample_df = table.select(key).sample(
        _SAMPLE_ROWS_PER_HOT_KEY / HOT_KEY_ROWS, seed=0
    )
    hot_keys_df = (
        sample_df.groupBy(key).count().filter(col("count") >= _SAMPLE_ROWS_PER_HOT_KEY)
    )
    top_rows = hot_keys_df.orderBy(desc("count")).take(max_hot_keys(table.sparkSession))
    return [row[key] for row in top_rows]


def salt_count(key: str, hot: Sequence) -> Column:
    """Return the number of salts for each value of `key`, which is 1 unless the value is `hot`.

    The n-th most frequent key has at most 1/n of the rows, so the salt count halves as n doubles.
    The total number of salts therefore grows only logarithmically with the number of hot keys.
    """
    tiers = []
    start = 0
    end = FULLY_SALTED_KEYS
    num_salts = SALTS
    while start < len(hot) and num_salts > 1:
        tiers.append(when(is_in_null_safe(key, hot[start:end]), num_salts))
        start = end
        end = 2 * end
        num_salts = num_salts // 2
    return coalesce(*tiers, lit(1))


def salted_lookup(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str,
    hot: Sequence | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Join like `join_dimension`, salting hot keys by `spread_by` to distribute them across tasks.

    AQE splits a partition only when its compressed size is large, and the rows of a hot key
    compress very well. The `hot` keys, most frequent first, are detected from `rows` if not
    provided. `within` names additional join keys, which use null-safe equality. Input bucketed by
    the key has no hot keys and is joined without being reshuffled.
    """
    if get_table_metadata(rows).bucketed_by == key and not within:
        return rows.join(dimension, key, how)
    hot = find_hot_keys(rows, key) if hot is None else hot
    join_keys = [*within, key]
    lookup_df = dimension.dropna(subset=[key]) if within else dimension
    if not hot:
        return join_dimension(rows, lookup_df, join_keys, how, match_nulls=bool(within))
    num_salts = salt_count(key, hot)
    salted_df = rows.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return join_dimension(
        salted_df, replicated_df, [*join_keys, "_salt"], how, match_nulls=bool(within)
    ).drop("_salt")


def with_match_flag(
    rows: DataFrame, keys_df: DataFrame, flag_column: str, spread_by: str | None = None
) -> DataFrame:
    """Add a boolean column marking the rows that have a match in `keys_df`, which must be distinct.

    With `spread_by`, hot values of a single key column are salted by that column.
    """
    flagged_df = keys_df.withColumn(flag_column, lit(True))
    if spread_by:
        (key,) = keys_df.columns
        joined_df = salted_lookup(rows, flagged_df, key, "left", spread_by=spread_by)
    else:
        joined_df = join_dimension(rows, flagged_df, keys_df.columns, "left")
    return joined_df.withColumn(flag_column, isnotnull(flag_column))


def with_group_count(
    rows: DataFrame,
    key: str,
    name: str,
    spread_by: str,
    where: Column | None = None,
    skewed: bool = True,
) -> DataFrame:
    """Add to every row the number of rows with the same non-null `key` that satisfy `where`.

    A window would sort a hot key's rows in one task. Instead, rows are salted by `spread_by`, a
    column that varies within the key, and each count is replicated only to the salts its key uses.
    This evaluates `rows` twice, so a window is used when the input is known not to be `skewed`.
    """
    count = F.count("*") if where is None else count_if(where)
    if not skewed:
        return rows.withColumn(
            name, when(isnotnull(key), count.over(Window.partitionBy(key)))
        )
    salted_df = rows.withColumn("_salt", pmod(F.hash(spread_by), lit(SALTS)))
    counts_df = salted_df.groupBy(key).agg(
        count.alias(name), collect_set("_salt").alias("_salts")
    )
    replicated_df = counts_df.select(key, explode("_salts").alias("_salt"), name)
    # This grouping shares the join's shuffle, and lets Spark skip the join if the count is unused.
    unique_df = replicated_df.groupBy(key, "_salt").agg(F.max(name).alias(name))
    return salted_df.join(unique_df, [key, "_salt"], "left").select(*rows.columns, name)


def require_unique(df: DataFrame, *key: str) -> DataFrame:
    """Return the same rows with an assertion that fails at execution time on a duplicate key."""
    non_key_aggs = [first(name).alias(name) for name in df.columns if name not in key]
    counts_df = df.groupBy(*key).agg(F.count("*").alias("_copies"), *non_key_aggs)
    message = concat(lit("Repeated key: "), to_json(struct(*key)))
    return counts_df.filter(assert_true(col("_copies") == 1, message).isNull()).select(
        *df.columns
    )


def require_complete(df: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows with assertions that fail at execution time on a null in `columns`."""
    for column in columns:
        df = df.filter(
            assert_true(isnotnull(column), f"Missing value: {column}").isNull()
        )
    return df


def join_one_to_one(left: DataFrame, right: DataFrame, *key: str) -> DataFrame:
    """Inner join two DataFrames, failing rather than fanning out if either has a duplicate key."""
    return require_unique(left, *key).join(require_unique(right, *key), list(key))
