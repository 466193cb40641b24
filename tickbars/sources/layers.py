"""Append-only Parquet layers: one job's sink is the next job's stream source."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from tickbars import settings
from tickbars.sources.tables import read_layer

BATCH_COLUMN = "batch_id"
#: Number under which compacted batches are kept.
COMPACTED = -1


def read_layer_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Tail a Parquet folder with a declared schema.

    ``glob`` picks files by name inside the folder. Leave
    ``max_files_per_trigger`` unset between layers: one upstream batch is spread
    over files by hash rather than time, so splitting it can make good rows late.
    """
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def write_layer_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str = settings.TRIGGER,
    available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet folder, exactly once through the checkpoint.

    ``available_now`` drains what exists and stops; otherwise the query runs
    every ``trigger``.
    """
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start(path)


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch's rows under its batch number.

    Writing a batch number again replaces that batch's rows and nothing else, also by none,
    so a batch replayed after a crash never duplicates. Use one output folder
    per checkpoint, since batch numbers restart with a new checkpoint.
    """
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={int(batch_id)}")


def read_batches(spark: SparkSession, path: str, schema: StructType, first: int | None = None, end: int | None = None) -> DataFrame:
    """Rows of a batch-keyed layer without the batch number; a layer not written yet is empty.

    With ``first`` or ``end``, only the folders of batches from ``first`` up to before ``end`` are read.
    """
    batch_schema = StructType(schema.fields + [StructField(BATCH_COLUMN, LongType(), True)])
    rows = read_layer(spark, path, batch_schema, missing_ok=True)
    if first is not None:
        rows = rows.filter(F.col(BATCH_COLUMN) >= first)
    if end is not None:
        rows = rows.filter(F.col(BATCH_COLUMN) < end)
    return rows.drop(BATCH_COLUMN)


def replace_layer(df: DataFrame, path: str, by: str | None = None) -> str | None:
    """Let the rows of ``df`` take the place of the layer at ``path``, which ``df`` may read.

    The rows are first written in full beside the layer, then both folders are renamed, so a
    reader finds the old rows or the new ones, never a part. The old folder is kept under the
    returned name (none if there was no layer); deleting it is left to whoever owns the data.
    ``by`` names a column to part the folder by. Do not replace the folder of a running stream sink,
    which keeps a list of its own files there. Renaming a folder is one step on HDFS and local
    disks; on an object store, point readers to a new path instead.
    """
    spark, beside = df.sparkSession, f"{path.rstrip('/')}-{uuid.uuid4().hex}"
    writer = df.write.partitionBy(by) if by else df.write
    writer.parquet(f"{beside}-new")
    jvm = spark.sparkContext._jvm
    place, new, old = (jvm.org.apache.hadoop.fs.Path(p) for p in (path, f"{beside}-new", f"{beside}-old"))
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    had_layer = files.exists(place)
    for source, target in [(place, old)] * had_layer + [(new, place)]:
        if not files.rename(source, target):
            raise OSError(f"could not rename {source} to {target}")
    spark.catalog.refreshByPath(path)
    return f"{beside}-old" if had_layer else None


def compact_batches(spark: SparkSession, path: str, schema: StructType) -> None:
    """Keep each distinct row of a batch-keyed layer once, in one folder that later batches are added to."""
    rows = read_batches(spark, path, schema).distinct()
    replace_layer(rows.withColumn(BATCH_COLUMN, F.lit(COMPACTED)), path, by=BATCH_COLUMN)


def by_date(df: DataFrame, time: str, date: str) -> DataFrame:
    """Add the UTC date of ``time`` and gather each date in few tasks, so that its folder gets few files.

    Adaptive execution splits a date that is too large for one task.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))
    return df.withColumn(date, day).hint("rebalance", date)


def compact_by_date(spark: SparkSession, path: str, schema: StructType, time: str = "event_time", date: str = "event_date") -> None:
    """Rewrite a layer as one folder per UTC date of ``time``, and one for rows without a time.

    All rows stay as they are, repeated ones too. Running it again, on a layer that already has such
    folders or also holds newer files beside them, gives the same rows.
    """
    replace_layer(by_date(spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path), time, date), path, by=date)


def read_dates(spark: SparkSession, path: str, schema: StructType, first=None, last=None, date: str = "event_date") -> DataFrame:
    """Rows of a layer with date folders; only those of the dates ``first`` to ``last`` are opened if given."""
    rows = spark.read.schema(StructType(schema.fields + [StructField(date, DateType(), True)])).parquet(path)
    if first is not None:
        rows = rows.filter(F.col(date) >= F.lit(first).cast("date"))
    if last is not None:
        rows = rows.filter(F.col(date) <= F.lit(last).cast("date"))
    return rows
