"""Exact counts of frequent phrases using the stripes pattern (Lin and Dyer, 2010).

A stripe holds the `total` occurrences of one prefix and the counts of the words that follow it.
Tasks emit one stripe per prefix and batch of texts, packed by destination partition. After the
shuffle, the stripes of each prefix are summed element-wise.

Each pass over the texts extends the prefixes by one word. A phrase can only be frequent if it is
still frequent with either its first or its last word removed, so each pass counts only the
candidates left by the previous one (Apriori pruning). The previous pass also gives each prefix's
frequency. To limit skew, the stripe of a hot prefix is split by a hash of the next word, and the
parts are merged by different tasks.

Letters A to Z are lower-cased. Phrases never span segments, which end at `.,;:!?` or a line break.
Words are separated by spaces and tabs.
"""

import math
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    lit,
    nullif,
    octet_length,
    translate,
    unhex,
    xxhash64,
)

from orderscope.llm.arrays import (
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    mix64,
    segment_sums,
)
from orderscope.llm.buckets import bucket_count, pack_buckets, packed_schema
from orderscope.llm.stored import store
from orderscope.llm.words import (
    SLICE_BYTES,
    Words,
    extend_hashes,
    join_words,
    split_batches,
    to_utf8_bytes,
)
from orderscope.llm.workers import limit_arrow_batch_size
from orderscope.operators.reshape import union_all

# Approximate maximum occurrences per stripe part, which also bounds its number of distinct words.
PART_OCCURRENCES = 2**20
# Maximum size of the frequent-phrase filter, in bytes. A saturated filter just prunes less.
SIEVE_SLOTS = 2**26

_PARTS_PER_TASK = 2
_SLOTS_PER_PHRASE = 16
_SLOTS_PER_ROW = 2**20
_BYTES_PER_WORD = 6
_SEGMENT_DELIMITERS = b".,;:!?\v\f\r"
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEGMENT_DELIMITERS,
    string.ascii_lowercase.encode() + b"\n" * len(_SEGMENT_DELIMITERS),
)
# Shuffle layout of a stripe: `size` next `words`, with their `counts` as decimal strings.
_STRIPE_LAYOUT = {
    "lang": bytes,
    "prefix": bytes,
    "split": np.bool_,
    "total": np.int32,
    "size": np.int32,
    "words": bytes,
    "counts": bytes,
}
_MERGED_STRIPE_SCHEMA = "lang binary, prefix binary, total long, next map<binary, long>"


def count_stripes(texts_df: DataFrame, max_length: int, min_count: int) -> DataFrame:
    """Materialise the merged stripes of prefixes occurring at least `min_count` times per `lang`.

    Each row has a `prefix` of up to `max_length - 1` words, its `total`, and a `next` map of the
    words that follow it at least `min_count` times. The empty prefix counts all words. A split
    stripe spans several rows whose totals must be summed, and may appear even if its prefix is
    below `min_count`.
    """
    spark = texts_df.sparkSession
    limit_arrow_batch_size(spark)
    seeded_df = texts_df.select(
        F.hex("lang").alias("lang"), xxhash64("lang").alias("seed"), "text"
    )
    total_bytes = seeded_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    occurrences = total_bytes // _BYTES_PER_WORD
    phrase_filter = _encode_split_counts(np.array([occurrences]))
    pass_results = []
    for length in range(max_length):
        if pass_results:
            phrase_filter, occurrences = _build_frequent_phrase_filter(
                pass_results[-1], length
            )
            if not occurrences:
                break
        num_tasks = bucket_count(spark, occurrences, _PARTS_PER_TASK * PART_OCCURRENCES)
        pass_results.append(
            _run_count_pass(seeded_df, length, phrase_filter, min_count, num_tasks)
        )
    return union_all(pass_results)


def explode_stripes(stripes_df: DataFrame) -> DataFrame:
    """Explode stripes into one row per `lang` and `phrase`, with its `count`."""
    entries_df = stripes_df.select(
        "lang", "prefix", explode("next").alias("word", "count")
    )
    phrase = concat_ws(" ", nullif("prefix", lit("")), "word")
    return entries_df.select("lang", phrase.alias("phrase"), "count")


def emit_stripes(
    batch: pa.RecordBatch, length: int, phrase_filter: np.ndarray, num_tasks: int
) -> pa.RecordBatch:
    """Emit a stripe for each occurrence of a `length`-word prefix that passes `phrase_filter`.

    Hashes only select the `task` that will merge the stripe; equality uses the words themselves.
    """
    normalised = [
        text.translate(_NORMALISATION_TABLE) + b"\n"
        for text in to_utf8_bytes(batch["text"])
    ]
    words = Words.of(pa.array(normalised, pa.large_binary()))
    text_indices = offsets_to_parent_indices(words.offsets)
    word_hashes = words.hashes()
    word_bytes = words.spellings()
    segment_ends = np.searchsorted(
        words.starts, np.flatnonzero(words.data == ord("\n"))
    )
    remaining_words = np.repeat(
        segment_ends, np.diff(segment_ends, prepend=0)
    ) - np.arange(len(text_indices))

    hashes = _hash_phrases(batch["seed"].to_numpy()[text_indices], word_hashes, length)
    split_codes = np.append(
        phrase_filter[hashes & (len(phrase_filter) - 1)] * (remaining_words >= length),
        length == 0,
    )
    starts = np.flatnonzero(split_codes[:-1])
    can_extend = (remaining_words[starts] > length) & (split_codes[starts + 1] > 0)
    num_parts = 1 << (split_codes[starts].astype(np.int64) - 1)
    part_ids = word_hashes.take(starts + length, mode="clip") & (num_parts - 1)

    lengths = np.full(len(starts), length)
    next_words = word_bytes.take(starts[can_extend] + length)
    ones = np.ones(len(starts), np.int64)
    return pa.record_batch(
        {
            "task": (hashes[starts] % num_tasks + part_ids) % num_tasks,
            "lang": batch["lang"].take(text_indices[starts]),
            "prefix": join_words(
                word_bytes.take(concat_ranges(starts, lengths)),
                counts_to_offsets(lengths),
            ),
            "split": num_parts > 1,
            "total": ones,
            "next": _build_count_maps(can_extend, next_words, ones[: len(next_words)]),
        }
    )


def merge_stripes(stripes: pa.RecordBatch, min_count: int = 1) -> pa.RecordBatch:
    """Sum stripes element-wise, grouped by task, language and prefix.

    Words and unsplit stripes below `min_count` are dropped. Parts of a split stripe are always
    kept, because they contribute to the prefix's total.
    """
    group_ids, group_rows = _factorize_rows(
        stripes["task"], stripes["lang"], stripes["prefix"]
    )
    entries = stripes["next"].cast(pa.list_(stripes["next"].type.field(0).type))
    words, counts = entries.flatten().flatten()
    vocabulary = words.dictionary_encode()
    vocab_size = max(len(vocabulary.dictionary), 1)
    entry_keys = (
        np.repeat(group_ids * vocab_size, entries.value_lengths())
        + vocabulary.indices.to_numpy()
    )
    order = np.argsort(entry_keys)
    offsets = run_offsets(entry_keys[order])
    sums = segment_sums(counts.to_numpy()[order], offsets)
    stripe_ids, word_ids = np.divmod(
        entry_keys[order[offsets[:-1]]][sums >= min_count], vocab_size
    )

    totals = np.zeros(len(group_rows), np.int64)
    np.add.at(totals, group_ids, stripes["total"].to_numpy())
    is_split = stripes["split"].take(group_rows).to_numpy(zero_copy_only=False)
    sizes = np.bincount(stripe_ids, minlength=len(group_rows))
    return pa.record_batch(
        {
            "task": stripes["task"].take(group_rows),
            "lang": stripes["lang"].take(group_rows),
            "prefix": stripes["prefix"].take(group_rows).cast(pa.binary()),
            "split": is_split,
            "total": totals,
            "next": _build_count_maps(
                sizes, vocabulary.dictionary.take(word_ids), sums[sums >= min_count]
            ),
        }
    ).filter(is_split | (totals >= min_count))


def _run_count_pass(
    seeded_df: DataFrame,
    length: int,
    phrase_filter: np.ndarray,
    min_count: int,
    num_tasks: int,
) -> DataFrame:
    broadcast_filter = seeded_df.sparkSession.sparkContext.broadcast(phrase_filter)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 2 * SLICE_BYTES):
            yield _pack_stripes(
                merge_stripes(
                    emit_stripes(batch, length, broadcast_filter.value, num_tasks)
                )
            )

    def reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Merge incrementally to bound memory use, however many tasks send the same stripe.
        buffer, pending_size = [], 0
        for batch in filter(len, batches):
            buffer.append(_unpack_stripes(batch))
            pending_size += len(buffer[-1]) + len(buffer[-1]["next"].keys)
            if pending_size > _PARTS_PER_TASK * PART_OCCURRENCES:
                buffer = [merge_stripes(pa.concat_batches(buffer))]
                pending_size = 0
        if buffer:
            yield merge_stripes(pa.concat_batches(buffer), min_count).drop_columns(
                ["task", "split"]
            )

    shuffled_df = seeded_df.mapInArrow(
        map_partition, packed_schema(_STRIPE_LAYOUT)
    ).repartitionById(num_tasks, "bucket")
    merged_df = shuffled_df.mapInArrow(reduce_partition, _MERGED_STRIPE_SCHEMA).select(
        unhex(col("lang").cast("string")).cast("string").alias("lang"),
        translate(col("prefix").cast("string"), "\t", " ").alias("prefix"),
        "total",
        col("next").cast("map<string, long>"),
    )
    stored_df = store(merged_df)
    broadcast_filter.destroy()
    return stored_df


def _pack_stripes(stripes: pa.RecordBatch) -> pa.RecordBatch:
    """Serialise stripes for the shuffle.

    Packed strings are space-delimited, so `lang` is hex-encoded and prefixes use tabs for spaces.
    """
    count_maps = stripes["next"]
    offsets = stripes["next"].offsets.to_numpy()
    entries = count_maps.keys, count_maps.items.cast(pa.string())
    return pack_buckets(
        _STRIPE_LAYOUT,
        stripes["task"].to_numpy(),
        stripes["lang"].cast(pa.large_binary()),
        pc.replace_substring(stripes["prefix"], " ", "\t").cast(pa.large_binary()),
        stripes["split"].to_numpy(zero_copy_only=False),
        stripes["total"].to_numpy(),
        np.diff(offsets),
        *(join_words(values.cast(pa.large_binary()), offsets) for values in entries),
    )


def _unpack_stripes(rows: pa.RecordBatch) -> pa.RecordBatch:
    decompress = zstandard.ZstdDecompressor().decompress
    fields = {}
    for name, dtype in _STRIPE_LAYOUT.items():
        payloads_with_flags = zip(
            rows[name].to_pylist(), rows["compressed"].to_pylist()
        )
        payloads = [
            decompress(payload) if is_compressed else payload
            for payload, is_compressed in payloads_with_flags
        ]
        if dtype is bytes:
            fields[name] = pc.split_pattern(
                pa.array(payloads, pa.binary()), " "
            ).flatten()
        else:
            fields[name] = np.frombuffer(b"".join(payloads), dtype)
    # A stripe with no next words unpacks to a single empty string, which must be dropped.
    is_nonempty = pc.not_equal(fields["words"], b"")
    counts = fields["counts"].filter(is_nonempty).cast(pa.int64()).to_numpy()
    return pa.record_batch(
        {
            "task": np.zeros(len(fields["size"]), np.int64),
            **{name: fields[name] for name in ("lang", "prefix", "split")},
            "total": fields["total"].astype(np.int64),
            "next": _build_count_maps(
                fields["size"], fields["words"].filter(is_nonempty), counts
            ),
        }
    )


def _build_frequent_phrase_filter(
    stripes_df: DataFrame, length: int
) -> tuple[np.ndarray, int]:
    """Return a hash filter of the frequent `length`-word phrases and their total occurrences.

    Each phrase stores its split code in the slot it hashes to. On a collision the highest code is
    kept, which at worst counts a rare phrase or splits a small stripe unnecessarily.
    """
    frequent_df = explode_stripes(stripes_df).withColumn("seed", xxhash64("lang"))
    num_phrases, occurrences = frequent_df.agg(count("*"), F.sum("count")).first()
    num_slots = min(
        2 ** math.ceil(math.log2(_SLOTS_PER_PHRASE * max(num_phrases, 1))), SIEVE_SLOTS
    )
    slots_per_row = min(num_slots, _SLOTS_PER_ROW)

    def assign_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = batch["seed"].to_numpy().repeat(length)
            hashes = _hash_phrases(seeds, Words.of(batch["phrase"]).hashes(), length)[
                ::length
            ]
            row, slot = np.divmod(hashes & (num_slots - 1), slots_per_row)
            split_codes = _encode_split_counts(batch["count"].to_numpy())
            yield pa.record_batch({"row": row, "slot": slot, "mark": split_codes})

    def build_filter_row(entries: pa.Table) -> pa.Table:
        split_codes = np.zeros(slots_per_row, np.int8)
        split_codes[entries["slot"].to_numpy()] = entries["mark"].to_numpy()
        return pa.table({"row": entries["row"][:1], "marks": [split_codes.tobytes()]})

    slots_df = frequent_df.mapInArrow(assign_slots, "row long, slot long, mark byte")
    max_codes_df = slots_df.groupBy("row", "slot").agg(F.max("mark").alias("mark"))
    phrase_filter = np.zeros((num_slots // slots_per_row, slots_per_row), np.int8)
    for row, split_codes in (
        max_codes_df.groupBy("row")
        .applyInArrow(build_filter_row, "row long, marks binary")
        .collect()
    ):
        phrase_filter[row] = np.frombuffer(split_codes, np.int8)
    return phrase_filter.ravel(), occurrences or 0


def _encode_split_counts(counts: np.ndarray) -> np.ndarray:
    """Convert occurrence counts to split codes.

    Code `m` means the prefix's stripe has `2 ** (m - 1)` parts; 0 is reserved for pruned prefixes.
    """
    return 1 + np.ceil(np.log2(np.maximum(counts / PART_OCCURRENCES, 1))).astype(
        np.int8
    )


def _hash_phrases(
    seeds: np.ndarray, word_hashes: np.ndarray, length: int
) -> np.ndarray:
    """Hash the `length`-word phrase starting at each word, seeded by its language."""
    for step in range(length):
        seeds = extend_hashes(seeds, np.roll(word_hashes, -step))
    return mix64(seeds)


def _factorize_rows(*columns: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return group IDs for equal rows, in order of first occurrence, and one row index per group."""
    group_ids = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        encoded = column.dictionary_encode()
        composite_keys = pa.array(
            group_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
        )
        group_ids = (
            composite_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        )
    group_rows = np.zeros(group_ids.max(initial=-1) + 1, np.int64)
    group_rows[group_ids] = np.arange(len(group_ids))
    return group_ids, group_rows


def _build_count_maps(
    sizes: np.ndarray, words: pa.Array, counts: np.ndarray
) -> pa.MapArray:
    offsets = counts_to_offsets(sizes).astype(np.int32)
    return pa.MapArray.from_arrays(offsets, words.cast(pa.binary()), pa.array(counts))
