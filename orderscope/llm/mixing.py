"""Weighted source mixing by systematic sampling, implemented entirely in Spark SQL.

Each source has a target size, which determines the expected number of copies per document. These
values are cumulatively summed within the source and shifted by one random offset. A document is
emitted once for each integer that its interval of the sum crosses. Documents are sorted by size,
so each source deviates from its target by less than the size of its largest document.

- Null texts have size 0. A null source is treated as a separate source and sorts last.
- A source with size 0 or weight 0 gets target 0 and no copies.
- Every row counts as a document, including duplicates and rows with a null `doc_id`. Size ties are
  broken by hashes of id and text, so results are deterministic regardless of partitioning.
- Other columns pass through unless they share a name with an output column. Empty input produces
  empty output.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    row_number,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from orderscope.llm.columns import stash_columns, restore_columns, word_count
from orderscope.llm.numbering import add_global_row_number, add_row_number_by_partition
from orderscope.llm.stored import broadcast_if_small, store
from orderscope.operators.joins import join_dimension

# Weights keyed by source name, or a list assigned round-robin to sources in code point order.
Weights = Mapping[str | None, float] | Sequence[float]

# Decimal sums are exact, so rounding error never gives a document an extra copy.
_COPIES_TYPE = "decimal(17, 12)"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
    size: str | None = None,
) -> DataFrame:
    """Add `size`, `source_size`, the source's `target` and the document's `copies` to each row.

    A budget of `total_share` times the corpus size is allocated to sources by weight. Each target
    is capped at `max_repeats` times its source's size, and the excess is redistributed by weight.
    `size` names a column to use instead of the word count of `text`.
    """
    plan = _build_mix_plan(docs, weights, total_share, max_repeats, seed, size)
    output_columns = {
        name: col(name) for name in ("size", "source_size", "target", "copies")
    }
    return restore_columns(plan, docs, **output_columns)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Emit each row unchanged, once per copy assigned by `plan_mix`."""
    plan = _build_mix_plan(docs, weights, total_share, max_repeats, seed, size=None)
    exploded = plan.withColumn("copy", explode(array_repeat(lit(True), col("copies"))))
    return restore_columns(exploded, docs)


def _build_mix_plan(
    docs: DataFrame,
    weights: Weights,
    total_share: float,
    max_repeats: int,
    seed: int,
    size: str | None,
) -> DataFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, total_share, max_repeats) < 0:
        raise ValueError("Give at least one weight, and nothing negative")
    docs_with_size = stash_columns(
        docs,
        source=col("source"),
        size=zeroifnull(size).cast("long") if size else word_count("text"),
        draw=xxhash64("doc_id", lit(seed)),
        content=xxhash64(size or "text"),
    )
    # Materialise and sort only the narrow metadata rows; the text stays in the input table.
    metadata = store(docs_with_size.select("source", "size", "draw", "content"))
    ranked = add_global_row_number(
        metadata, "source", [desc("size"), "draw", "content"]
    )
    source_sizes = ranked.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _compute_source_targets(
        source_sizes.withColumn("weight", _source_weight(weights)),
        total_share,
        max_repeats,
    )
    offset = pmod(xxhash64("source", lit(seed)), lit(10**9)) / 1e9
    rates = targets.withColumns(
        {
            "expected": zeroifnull(try_divide("target", "source_size")).cast(
                _COPIES_TYPE
            ),
            "offset": offset.cast(_COPIES_TYPE),
        }
    )

    # The sampling rate is constant per source, so the prefix sum is the row number times the rate.
    interval_start = col("number").cast("decimal(18, 0)") * col("expected") + col(
        "offset"
    )
    num_copies = floor(interval_start + col("expected")) - floor(interval_start)
    docs_with_rates = join_dimension(
        _join_row_numbers(docs_with_size, ranked),
        broadcast_if_small(rates),
        "source",
        match_nulls=True,
    )
    return docs_with_rates.withColumn("copies", num_copies.cast("int"))


def _join_row_numbers(docs: DataFrame, ranked: DataFrame) -> DataFrame:
    """Join `size` and `number` back to the full rows on hashes of id, source and content.

    Rows with the same join key are adjacent in the ranking and get consecutive row numbers.
    """
    identity_hash = xxhash64(xxhash64("source"), "draw", "content").alias("identity")
    row_ranges = store(
        ranked.groupBy("draw", identity_hash).agg(
            F.min("size").alias("size"),
            F.min("number").alias("first"),
            count("*").alias("rows"),
        )
    )
    joined = join_dimension(
        docs.drop("size").withColumn("identity", identity_hash),
        row_ranges,
        ["draw", "identity"],
    )
    numbered = joined.filter(col("rows") == 1).withColumn("number", lit(0))
    if not row_ranges.filter(col("rows") > 1).isEmpty():
        duplicates = add_row_number_by_partition(
            joined.filter(col("rows") > 1), "identity", []
        )
        numbered = numbered.unionByName(duplicates)
    return numbered.withColumn("number", col("first") + col("number"))


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        )
        return coalesce(*weight_cases, lit(0.0))
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def _compute_source_targets(
    sources: DataFrame, total_share: float, max_repeats: int
) -> DataFrame:
    """Allocate the budget by non-iterative water-filling. The windows see one row per source.

    Sources saturate in order of their cap-to-weight ratio. For each source, assuming all earlier
    ones are capped gives a candidate size per unit weight for the rest. The largest is the solution.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_repeats)
    cap_per_weight = try_divide(cap, weight)
    global_window = Window.partitionBy()
    budget = F.sum("source_size").over(global_window) * float(total_share)
    allocated = (
        F.sum(cap).over(Window.orderBy(cap_per_weight.asc_nulls_last(), "source")) - cap
    )
    remaining_weight = F.sum(weight).over(
        Window.orderBy(cap_per_weight.desc_nulls_first(), desc("source"))
    )
    levels = sources.withColumn(
        "level", try_divide(budget - allocated, remaining_weight)
    )
    level = zeroifnull(F.max("level").over(global_window))
    return levels.select(
        "source", "source_size", least(cap, level * weight).alias("target")
    )
