import pyarrow as pa
import pytest

from orderscope.llm.buckets import per_bucket


@pytest.fixture
def bucket_loads(monkeypatch):
    """Capture per-bucket record counts for a module's first packed shuffle with a given field."""

    def install_spy(module, field: str) -> list[int]:
        bucket_sizes = []

        def count_records(*fields):
            return pa.record_batch({"records": [len(fields[0])]})

        def per_bucket_spy(packed, layout, buckets, *args):
            if field in layout and not bucket_sizes:
                counts_df = per_bucket(
                    packed, layout, buckets, count_records, "records long"
                )
                bucket_sizes.extend(row.records for row in counts_df.collect())
            return per_bucket(packed, layout, buckets, *args)

        monkeypatch.setattr(module, "per_bucket", per_bucket_spy)
        return bucket_sizes

    return install_spy
