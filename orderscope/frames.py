"""Helpers for working with collections of named DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CONCURRENT_JOBS = 8

Frames = Mapping[str, DataFrame]
Result = TypeVar("Result")


class LazyFrames(Mapping[str, DataFrame]):
    """Named DataFrames that are built on first access, so a job loads only what it needs."""

    def __init__(self, names: Iterable[str], build: Callable[[str], DataFrame]):
        self._locks = {name: Lock() for name in names}
        self._build = build
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self._built:
                self._built[name] = self._build(name)
            return self._built[name]

    def __contains__(self, name: object) -> bool:
        return name in self._locks

    def __iter__(self) -> Iterator[str]:
        return iter(self._locks)

    def __len__(self) -> int:
        return len(self._locks)


def run_concurrently(
    spark: SparkSession, names: Iterable[str], action: Callable[[str], Result]
) -> dict[str, Result]:
    """Run an independent Spark action per name concurrently, canceling pending ones on failure.

    The final stages of an aggregation have few tasks; overlapping them keeps the cluster busy.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action), name)
            for name in names
        }
        for completed in as_completed(futures.values()):
            if error := completed.exception():
                pool.shutdown(cancel_futures=True)
                raise error
        return {name: future.result() for name, future in futures.items()}


def register_views(frames: Frames, prefix: str = "") -> None:
    """Register each DataFrame as a temporary view for `spark.sql`."""
    for name, df in frames.items():
        df.createOrReplaceTempView(prefix + name)
