"""Run functions over Arrow batches in tasks."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame

from rotolake.session import find_library

T = TypeVar("T")
_kept: dict[Hashable, object] = {}
_owner: list[str] = []


def map_batches(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``mapInArrow`` for functions that use this library."""
    find_library(rows.sparkSession)
    owner = function.__module__

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin(owner)
        return function(batches)

    return rows.mapInArrow(run, schema)


def begin(owner: str) -> None:
    """Free what other modules' functions kept in this worker process."""
    if _owner != [owner]:
        _kept.clear()
        _owner[:] = [owner]


def kept(key: Hashable, make: Callable[[], T]) -> T:
    """What a worker process keeps from task to task, until it works for another module."""
    if key not in _kept:
        _kept[key] = make()
    return _kept[key]
