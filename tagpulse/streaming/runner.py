"""Starting file-sourced streams and running them to completion against a checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tagpulse.sources.files import exists


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, fmt: str = "parquet",
                glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``folder`` (files matching ``glob``), oldest files first."""
    reader = spark.readStream.schema(schema).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def read_landed_stream(spark: SparkSession, root: str, pattern: str, schema: T.StructType) -> DataFrame:
    """A file stream over the landed Parquet tables of ``root`` whose names match ``pattern``.

    A table is one file or a folder of part files.
    """
    # Braces make any name a pattern: a stream over the plain path of a single file is refused.
    return read_stream(spark, f"{root.rstrip('/')}/{{{pattern}}}", schema)


def start(df: DataFrame, path: str | None, checkpoint: str, fmt: str = "parquet", output_mode: str = "append",
          available_now: bool = True, interval: str | None = None, foreach_batch=None) -> StreamingQuery:
    """Start a query; ``available_now`` processes what has landed and stops, otherwise it runs every ``interval``."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(fmt).option("path", path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def run_once(df: DataFrame, path: str | None, checkpoint: str, **kwargs) -> None:
    """Process everything available, then stop; the checkpoint lets a later run continue where this one ended."""
    query = start(df, path, checkpoint, available_now=True, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def store_once(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write a micro-batch into its own folder of a dataset, unless a run that was cut short has done so before.

    A batch that is repeated after a failure has the same rows, so what is stored stays and no reader sees it twice.
    """
    folder = f"{path}/batch_id={batch_id}"
    if not exists(df.sparkSession, f"{folder}/_SUCCESS"):
        df.write.mode("overwrite").option("ignoreNullFields", "false").format(fmt).save(folder)


def read_stored(spark: SparkSession, path: str, schema: str | T.StructType, fmt: str = "parquet") -> DataFrame:
    """All rows of a dataset written by :func:`store_once`; none before the first batch."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(f"{path}/batch_id=*")
