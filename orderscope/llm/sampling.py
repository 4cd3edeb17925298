"""Deterministic, size-limited sampling for classifier training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    greatest,
    lit,
    octet_length,
    row_number,
)

from orderscope.llm.columns import uniform
from orderscope.llm.stored import broadcast_if_small
from orderscope.operators.joins import join_dimension

# Pre-sample this multiple of the limit to allow for error in the approximate distinct count.
_OVERSAMPLING_FACTOR = 1.5


def sample_per_label(
    df: DataFrame,
    label_col: str,
    example_col: str,
    limit: int,
    enough_bytes: int | None = None,
) -> DataFrame:
    """Sample up to `limit` distinct, non-null examples per non-null label, selected by hash.

    Returns only the label and example columns. Examples are deduplicated so frequent values cannot
    dominate the sample. Sampling for a label stops once its total size reaches `enough_bytes`.
    """
    pairs = df.select(label_col, example_col).dropna()
    rate = (
        _OVERSAMPLING_FACTOR
        * limit
        / greatest(approx_count_distinct(example_col), lit(1))
    )
    pairs_with_rates = join_dimension(
        pairs,
        broadcast_if_small(pairs.groupBy(label_col).agg(rate.alias("rate"))),
        label_col,
    )
    candidates = (
        pairs_with_rates.filter(uniform(example_col) < col("rate"))
        .select(label_col, example_col)
        .distinct()
    )
    window = Window.partitionBy(label_col).orderBy(uniform(example_col))
    byte_length = octet_length(example_col)
    within_limits = row_number().over(window) <= limit
    if enough_bytes is not None:
        within_limits &= F.sum(byte_length).over(window) - byte_length < enough_bytes
    return (
        candidates.withColumn("wanted", within_limits).filter("wanted").drop("wanted")
    )
