"""Stored tables of a tick warehouse folder, one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickbars.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table with its declared schema; filters and projections reach the Parquet scan."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def _missing(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass")
    return cond() == "PATH_NOT_FOUND"


def read_layer(spark: SparkSession, path: str, schema: StructType, missing_ok: bool = False) -> DataFrame:
    """Snapshot of a layer that may still be growing.

    With ``missing_ok``, a path that does not exist yet reads as an empty table
    of ``schema``; every other error propagates.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if missing_ok and _missing(err):
            return spark.createDataFrame([], schema)
        raise
