"""Small helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.plans.scratch import fresh_dir, shared_dir
from tillroll.sinks.fs import delete_own

_passing: list[list[str]] = []


def settled(df: DataFrame) -> DataFrame:
    """Work out ``df`` once and keep it in the shared checkpoint folder, so that lost executors lose nothing."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, purpose: str, keep: bool = False) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back, so that Spark knows its true size.

    Inside ``cleared``, the files are deleted when the block ends unless told to ``keep`` them.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    if _passing and not keep:
        _passing[-1].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cleared(spark: SparkSession) -> Iterator[None]:
    """Deletes what ``stored`` writes inside the block, whose results must be stored with ``keep`` before it ends."""
    _passing.append([])
    try:
        yield
    finally:
        for path in _passing.pop():
            delete_own(spark, path)


def map_rows(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], schema: str) -> DataFrame:
    """``mapInArrow`` for a function that yields single rows; they go back in batches of some thousand."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(function(batches), 4096):
            columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), fields)]
            yield pa.RecordBatch.from_arrays(columns, schema=fields)

    return df.mapInArrow(run, schema)
