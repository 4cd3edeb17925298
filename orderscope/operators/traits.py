"""Table metadata available without a scan. It affects the choice of plan, never the results.

Metadata is attached to a specific DataFrame instance and does not propagate to derived DataFrames.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

# Maps each column to its most frequent values, each paired with a lower bound on its row count.
CommonValues = Mapping[str, Sequence[Sequence]]


@dataclass(frozen=True)
class TableMetadata:
    """Planning hints for a table. `bucketed_by` names a bucketing column that has no hot keys.

    A table that is not `searchable` must not be read while a plan is still being built.
    """

    bucketed_by: str | None = None
    common_values: CommonValues = field(default_factory=dict)
    searchable: bool = True


_METADATA_REGISTRY: WeakKeyDictionary[DataFrame, TableMetadata] = WeakKeyDictionary()


def with_table_metadata(df: DataFrame, metadata: TableMetadata) -> DataFrame:
    _METADATA_REGISTRY[df] = metadata
    return df


def get_table_metadata(df: DataFrame) -> TableMetadata:
    return _METADATA_REGISTRY.get(df, TableMetadata())
