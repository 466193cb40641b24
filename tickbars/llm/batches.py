"""Functions over Arrow batches inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

import tickbars
from tickbars.session import fresh_folder

ARROW = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(), "boolean": pa.bool_(),
         "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()), "array<string>": pa.list_(pa.string())}


def _reachable(df: DataFrame) -> DataFrame:
    """In local mode, let the tasks find this package wherever Python was started.

    On a cluster the package is installed or passed with ``--py-files``, like any other.
    """
    context = df.sparkSession.sparkContext
    if context.master.startswith("local["):
        context.environment["PYTHONPATH"] = os.path.dirname(os.path.dirname(tickbars.__file__))
    return df


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    return _reachable(df).mapInArrow(function, schema)


def map_groups(df: DataFrame, keys: list[str], function: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """``function`` over the rows of each group; the groups must have a bounded size."""
    return _reachable(df).groupBy(*keys).applyInArrow(function, schema)


def batch_of(schema: str, columns: Sequence) -> pa.RecordBatch:
    """A batch with one list or array per column of ``schema`` ("name type, ...")."""
    fields = [x.split(maxsplit=1) for x in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, ARROW[kind]) for c, (_, kind) in zip(columns, fields, strict=True)], names=[n for n, _ in fields])


def stored(df: DataFrame, label: str = "step") -> DataFrame:
    """Compute ``df`` once, as a table in the shared folder that every executor reads."""
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
