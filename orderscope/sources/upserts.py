"""Key-based lookups and upserts on a published table that touch only the affected partitions."""

import math
from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from orderscope.functions.conditions import is_true
from orderscope.functions.times import month_start
from orderscope.operators.joins import join_dimension
from orderscope.operators.reshape import aggregate
from orderscope.sources.snapshots import Draft, Snapshot

ROWS_PER_PART = 2_000_000

# Partitions are normally written without a shuffle. Writing more partitions than this, or smaller
# ones, would produce many small files, so the rows are repartitioned first.
PARTS_PER_TASK = 64
SMALL_PART_ROWS = 5_000

# Broadcast up to BROADCAST_KEYS join keys. Above that, broadcast a Bloom filter of FILTER_WORDS
# 64-bit words instead, and shuffle only the rows that pass it for the join.
BROADCAST_KEYS = 500_000
FILTER_WORDS = 2**19

SOURCE_PART = "source_part"


class _TableSize(NamedTuple):
    """A table's row count and the number of buckets and partitions it requires."""

    rows: int
    buckets: int
    parts: int


@dataclass(frozen=True)
class KeyedTable:
    """A table that is hash-bucketed by key, with each bucket partitioned by month.

    Updates never move a row to another bucket, so an upsert reads only the buckets of its keys and
    rewrites only the partitions that gain or lose a row. Partitions are labelled
    `<month>_<bucket>_<buckets>`. The bucket count is a power of two and grows with the table. For
    a secondary index, set `bucketed_by` to the subset of key columns used for lookups.
    """

    name: str
    key: tuple[str, ...]
    dated_by: str | None = None
    bucketed_by: tuple[str, ...] = ()

    def replace(
        self, txn: Draft, rows: DataFrame, sized_like: DataFrame | None = None
    ) -> None:
        """Overwrite the table. Reads `rows` twice unless `sized_like` is given for sizing."""
        size = self._size_of(rows if sized_like is None else sized_like)
        label = self._label(size.buckets)
        repartition = _needs_repartition(size.rows, size.parts)
        txn.replace_parts(self.name, rows, label, txn.parts(self.name), repartition)

    def rows_for(self, snapshot: Snapshot, lookup_df: DataFrame) -> DataFrame:
        """Return rows whose key is in `lookup_df`. Materialize it first, as it is read twice."""
        keys = lookup_df.select(*(self.bucketed_by or self.key))
        buckets = _collect_distinct_values(keys, self._bucket(self._buckets(snapshot)))
        parts = {
            part
            for part in snapshot.parts(self.name)
            if int(part.split("_")[1]) in buckets
        }
        return filter_by_keys(snapshot.read_parts(self.name, parts), keys, "left_semi")

    def rows_at(self, snapshot: Snapshot, lookup_df: DataFrame) -> DataFrame:
        """Like `rows_for`, but also prune partitions by month using the dates in `lookup_df`."""
        rows = snapshot.read_parts(
            self.name, _collect_distinct_values(lookup_df, self.part(snapshot))
        )
        return filter_by_keys(rows, lookup_df.select(*self.key), "left_semi")

    def upsert(
        self, txn: Draft, rows: DataFrame, old_rows: DataFrame | None = None
    ) -> set[str]:
        """Upsert the materialized `rows` by key and return the labels of the changed partitions.

        Passing `old_rows` skips the lookup of existing rows. Keys that are in `old_rows` but not
        in `rows` are deleted.
        """
        before = txn.parts(self.name)
        if not before:
            self.replace(txn, rows)
            return set(txn.parts(self.name))
        if old_rows is None:
            old_rows = self.rows_for(txn, rows)
            keys_to_remove = rows.select(*self.key)
        else:
            keys_to_remove = old_rows.select(*self.key)
        if affected_parts := _collect_distinct_values(
            rows.unionByName(old_rows), self.part(txn)
        ):
            existing = txn.read_parts(self.name, affected_parts)
            merged = filter_by_keys(existing, keys_to_remove, "left_anti").unionByName(
                rows
            )
            repartition = _needs_repartition(existing.count(), len(affected_parts))
            txn.replace_parts(
                self.name, merged, self.part(txn), affected_parts, repartition
            )
            is_oversized = txn.read_parts(
                self.name, affected_parts
            ).count() > ROWS_PER_PART * len(affected_parts)
            if is_oversized and self._size_of(txn[self.name]).buckets > self._buckets(
                txn
            ):
                self.replace(txn, txn[self.name])
        return get_changed_parts(before, txn.parts(self.name))

    def part(self, snapshot: Snapshot) -> Column:
        """Return an expression for each row's partition label."""
        return self._label(self._buckets(snapshot))

    def _buckets(self, snapshot: Snapshot) -> int:
        return next((int(part.split("_")[2]) for part in snapshot.parts(self.name)), 1)

    def _size_of(self, rows: DataFrame) -> _TableSize:
        monthly_counts = rows.groupBy(self._month()).count()
        num_rows, num_months, max_monthly_rows = monthly_counts.agg(
            F.sum("count"), count("*"), F.max("count")
        ).first()
        num_buckets = 2 ** max(
            math.ceil(math.log2((max_monthly_rows or 1) / ROWS_PER_PART)), 0
        )
        return _TableSize(num_rows or 0, num_buckets, num_months * num_buckets)

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(*(self.bucketed_by or self.key)), lit(num_buckets))

    def _month(self) -> Column:
        month = month_start(self.dated_by) if self.dated_by else lit(None)
        return coalesce(month.cast("string"), lit("undated"))

    def _label(self, num_buckets: int) -> Column:
        return concat_ws(
            "_", self._month(), self._bucket(num_buckets), lit(num_buckets)
        )


def _needs_repartition(rows: int, parts: int) -> bool:
    return parts > PARTS_PER_TASK or rows < parts * SMALL_PART_ROWS


def month_of_part(label: str) -> str:
    return label.partition("_")[0]


def get_changed_parts(before: dict[str, str], after: dict[str, str]) -> set[str]:
    """Return the partitions that were added, rewritten or removed between two table versions."""
    return {part for part, _ in before.items() ^ after.items()}


def filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join `rows` with `keys`. Materialize `keys`, as they are counted first.

    Small key sets are broadcast to avoid a shuffle. For large ones, a Bloom filter limits the
    shuffle to rows that may match, in which case an anti join reads `rows` twice.
    """
    if keys.count() <= BROADCAST_KEYS:
        return join_dimension(rows, broadcast(keys), keys.columns, how)
    candidates, unmatched = _split_by_bloom_filter(rows, keys)
    joined = join_dimension(candidates, keys.distinct(), keys.columns, how)
    return joined if how == "left_semi" else unmatched.unionByName(joined)


def _split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches with a Bloom filter of `keys`."""
    # Salt the hash so that it is independent of the bucketing hash.
    key_hash = xxhash64(lit("filter"), *keys.columns)
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft", lit(1).cast("long"), shiftrightunsigned(key_hash, shift) % 64
        )
        for shift in (40, 46, 52)
    )
    word_index = pmod(key_hash, lit(FILTER_WORDS))
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = aggregate(keys, word_index.alias("_word"), _bits=bit_or(mask))
    probed = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = is_true(col("_bits").bitwiseAND(mask) == mask)
    return probed.filter(may_match).select(*rows.columns), probed.filter(
        ~may_match
    ).select(*rows.columns)


def update_partial_sums(
    txn: Draft, table: str, new_sums: DataFrame, stale_parts: Collection[str]
) -> DataFrame:
    """Replace the rows for `stale_parts` in a small table of partial sums per `SOURCE_PART`."""
    if table in txn:
        new_sums = new_sums.unionByName(
            txn[table].filter(~col(SOURCE_PART).isin(list(stale_parts)))
        )
    return txn.replace(table, new_sums)


def _collect_distinct_values(rows: DataFrame, bucket_or_part: Column) -> set:
    return {value for (value,) in rows.select(bucket_or_part).distinct().collect()}
