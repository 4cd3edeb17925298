"""Load batches of unparsed CSV records, accepting or rejecting each batch atomically.

Writes the nine typed tables, whose rows keep their `batch_id` and `record_id`, along with:

- `loaded_batches`: a ledger of accepted batches that makes reruns idempotent.
- `rejected_batches` and `bad_records`: the latest run's failures. A fixed batch can be resubmitted.

The ledger stores a digest of each batch. If a loaded batch is resubmitted with different records,
it is rejected and all its records are reported as bad. Previously loaded rows are left unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, length, lit, xxhash64, zeroifnull

from orderscope.frames import run_concurrently
from orderscope.functions.numbers import money_sum
from orderscope.operators.joins import find_hot_keys, salted_lookup
from orderscope.operators.reshape import aggregate, union_all
from orderscope.sources.csv_records import (
    BAD_RECORD_TARGET,
    validate_records,
    cast_fields,
)
from orderscope.sources.schemas import MONEY, TABLES, TEXT, TableSpec
from orderscope.sources.scratch import materialize
from orderscope.sources.snapshots import Draft, Snapshot, Store

BATCH_CHANGED_REASON = "its delivery was loaded before, with other records"


def load_batches(records: DataFrame, store: Store) -> Snapshot:
    """Append the rows of every new batch that has no bad records."""
    txn = store.draft()
    # Partition by target so that each table's writer reads only its own records.
    validated = materialize(
        _check_unloaded_batches(txn, records).drop("record_text"), "target"
    )
    bad_records = validated.filter(col("target") == BAD_RECORD_TARGET)
    batch_aggs = {
        "records": count("*"),
        "bad_records": count("problem"),
        "digest": F.sum("digest"),
    }
    batch_status = materialize(aggregate(validated, "batch_id", **batch_aggs))
    batch_status = batch_status.withColumn("accepted", col("bad_records") == 0)
    accepted_records = _filter_by_batch(
        validated, batch_status.filter(~col("accepted")), "left_anti", records
    )

    def load_table(table: str) -> DataFrame:
        table_records = accepted_records.filter(col("target") == table)
        typed_df = table_records.select(
            *cast_fields(TABLES[table]), "batch_id", "record_id"
        )
        return _row_metrics(txn.append(table, typed_df), TABLES[table])

    report = _with_totals(
        batch_status,
        union_all(run_concurrently(store.spark, TABLES, load_table).values()),
    )
    txn.append("loaded_batches", report.filter("accepted"))
    txn.replace("rejected_batches", report.filter(~col("accepted")))
    txn.replace(
        "bad_records",
        bad_records.select("record_id", "batch_id", "table_name", "problem"),
    )
    return txn.commit()


def batch_report(snapshot: Snapshot) -> DataFrame:
    """Return record counts, status and loaded-row totals for each batch's latest submission."""
    rejected = snapshot["rejected_batches"]
    accepted = snapshot["loaded_batches"].join(rejected, "batch_id", "left_anti")
    return accepted.unionByName(rejected).drop("digest")


def _record_hash() -> Column:
    """Return the record hash as a decimal wide enough to sum over a batch without overflow."""
    return xxhash64("record_id", "table_name", "record_text").cast("decimal(28,0)")


def _filter_by_batch(
    df: DataFrame, batches: DataFrame, how: str, records: DataFrame
) -> DataFrame:
    """Filter rows by `batch_id`, salting the batch IDs that are hot keys in `records`."""
    hot_keys = find_hot_keys(records, "batch_id")
    batch_ids = batches.select("batch_id")
    return salted_lookup(
        df, batch_ids, "batch_id", how, spread_by="record_id", hot=hot_keys
    )


def _check_unloaded_batches(txn: Draft, records: DataFrame) -> DataFrame:
    """Run `validate_records` on new batches; skip loaded batches, or reject them if they changed."""
    hashed = records.withColumn("digest", _record_hash())
    if "loaded_batches" not in txn:
        return validate_records(hashed)
    ledger = txn["loaded_batches"]
    incoming_digests = aggregate(records, "batch_id", now=F.sum(_record_hash()))
    changed_batches = materialize(
        incoming_digests.join(ledger, "batch_id").filter(col("now") != col("digest"))
    )
    rejected = _filter_by_batch(
        hashed, changed_batches, "left_semi", records
    ).withColumns(
        {"problem": lit(BATCH_CHANGED_REASON), "target": lit(BAD_RECORD_TARGET)}
    )
    return union_all(
        [
            validate_records(_filter_by_batch(hashed, ledger, "left_anti", records)),
            rejected,
        ]
    )


def _row_metrics(df: DataFrame, spec: TableSpec) -> DataFrame:
    columns = spec.columns.items()
    null_flags = [isnull(name).cast("long") for name in spec.columns]
    lengths = [zeroifnull(length(name)) for name, dtype in columns if dtype == TEXT]
    amounts = [zeroifnull(name) for name, dtype in columns if dtype == MONEY]
    sums = (sum(terms, lit(0)) for terms in (null_flags, lengths, amounts))
    return df.select("batch_id", *sums).toDF("batch_id", "nulls", "chars", "money")


def _with_totals(batch_status: DataFrame, row_metrics: DataFrame) -> DataFrame:
    totals = {
        "null_fields": F.sum("nulls"),
        "text_chars": F.sum("chars"),
        "money_total": money_sum("money"),
    }
    report = batch_status.join(
        aggregate(row_metrics, "batch_id", **totals), "batch_id", "left"
    )
    return materialize(report.withColumns({name: zeroifnull(name) for name in totals}))
