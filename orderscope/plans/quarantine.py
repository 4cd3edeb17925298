"""Ingest CSV records into the stored raw tables with record-level constraint validation.

In addition to the nine tables, the store holds `admitted_records`, which makes reruns idempotent,
and `quarantine`, which keeps each rejected record with its text and outcome. Every run revalidates
quarantined records, so an orphaned record is admitted once its parent arrives.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from orderscope.frames import run_concurrently
from orderscope.functions.conditions import any_null
from orderscope.operators.joins import find_hot_keys, salted_lookup
from orderscope.operators.reshape import aggregate, union_all
from orderscope.sources.csv_records import (
    BAD_RECORD_TARGET,
    validate_records,
    cast_fields,
)
from orderscope.sources.schemas import TABLES
from orderscope.sources.scratch import materialize
from orderscope.sources.snapshots import Draft, Snapshot, Store
from orderscope.sources.upserts import filter_by_keys

ADMITTED = "admitted"

# Unlike the curated tables, raw products may reference any category, and raw geolocation rows
# require only a ZIP prefix and may contain duplicates.
_GEOLOCATION_SPEC = TABLES["geolocation"]
RAW_CONSTRAINTS = TABLES | {
    "products": replace(TABLES["products"], parents={}),
    "geolocation": replace(
        _GEOLOCATION_SPEC, key=(), optional=tuple(_GEOLOCATION_SPEC.columns)[1:]
    ),
}

_RECORD_COLUMNS = ["record_id", "table_name", "record_text"]
_OUTCOME_COLUMNS = ["record_id", "table_name", "outcome"]


def ingest_records(records: DataFrame, store: Store) -> Snapshot:
    """Append valid records to the stored raw tables and quarantine the rest.

    A record's outcome is the first of `malformed`, `null_required`, `repeated_key`,
    `missing_parent` and `admitted` that applies. For duplicate keys, the lowest `record_id` is kept.
    """
    txn = store.draft()
    parsed = materialize(validate_records(_get_pending_records(txn, records)), "target")
    malformed = parsed.filter(col("target") == BAD_RECORD_TARGET)

    def ingest_table(table: str) -> DataFrame:
        validated = materialize(
            _validate_records(txn, table, parsed.filter(col("target") == table))
        )
        valid_records = validated.filter(col("outcome") == ADMITTED)
        txn.append(table, valid_records.select(*TABLES[table].columns))
        return validated.select(*_RECORD_COLUMNS, "outcome")

    # Process parent tables first so that rejections cascade to all dependent records.
    table_outcomes: dict[str, DataFrame] = {}
    while pending_tables := [table for table in TABLES if table not in table_outcomes]:
        ready_tables = [
            t
            for t in pending_tables
            if table_outcomes.keys() >= set(RAW_CONSTRAINTS[t].parents.values())
        ]
        table_outcomes |= run_concurrently(store.spark, ready_tables, ingest_table)

    malformed_outcomes = malformed.select(
        *_RECORD_COLUMNS, lit("malformed").alias("outcome")
    )
    outcomes = union_all([malformed_outcomes, *table_outcomes.values()])
    txn.append(
        "admitted_records",
        outcomes.filter(col("outcome") == ADMITTED).select(*_OUTCOME_COLUMNS),
    )
    txn.replace("quarantine", outcomes.filter(col("outcome") != ADMITTED))
    return txn.commit()


def record_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return the table name and current outcome of every record received so far."""
    return snapshot["admitted_records"].unionByName(
        snapshot["quarantine"].select(*_OUTCOME_COLUMNS)
    )


def _get_pending_records(txn: Draft, records: DataFrame) -> DataFrame:
    """Return new and quarantined records. A resubmitted record replaces its quarantined version."""
    incoming = records.select(*_RECORD_COLUMNS)
    if "quarantine" not in txn:
        return incoming
    quarantined = (
        txn["quarantine"]
        .select(*_RECORD_COLUMNS)
        .join(incoming, "record_id", "left_anti")
    )
    return incoming.join(txn["admitted_records"], "record_id", "left_anti").unionByName(
        quarantined
    )


def _validate_records(txn: Draft, table: str, records: DataFrame) -> DataFrame:
    """Cast one table's well-formed records to its schema and add the validation `outcome`."""
    spec = RAW_CONSTRAINTS[table]
    df = typed_df = records.select(*_RECORD_COLUMNS, *cast_fields(spec))
    missing_required = any_null(spec.required)
    is_duplicate = lit(False)
    if spec.key:
        first_ids = aggregate(
            typed_df.filter(~missing_required), *spec.key, first_id=F.min("record_id")
        )
        existing_keys = _find_existing_keys(txn[table], typed_df, *spec.key)
        new_keys = first_ids.join(existing_keys, list(spec.key), "left_anti")
        join_key, *other_keys = spec.key
        df = salted_lookup(
            typed_df,
            new_keys,
            join_key,
            "left",
            spread_by="record_id",
            within=other_keys,
        )
        is_duplicate = ~col("record_id").eqNullSafe(col("first_id"))
    for column, parent in spec.parents.items():
        parent_keys = _find_existing_keys(txn[parent], typed_df, column).withColumn(
            f"has_{column}", lit(True)
        )
        hot_keys = find_hot_keys(typed_df, column)
        df = salted_lookup(
            df, parent_keys, column, "left", spread_by="record_id", hot=hot_keys
        )
    is_orphan = any_null(f"has_{column}" for column in spec.parents)
    outcome = when(missing_required, "null_required").when(is_duplicate, "repeated_key")
    return df.withColumn(
        "outcome", outcome.when(is_orphan, "missing_parent").otherwise(ADMITTED)
    )


def _find_existing_keys(
    stored_df: DataFrame, incoming_df: DataFrame, *key_columns: str
) -> DataFrame:
    """Return incoming keys that exist in the stored table, without shuffling it for small batches."""
    return filter_by_keys(
        stored_df.select(*key_columns), incoming_df.select(*key_columns), "left_semi"
    ).distinct()
