"""Running a streaming job over a table folder until everything present has been consumed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def table_stream(spark: SparkSession, folder: str, name: str | None = None,
                 max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table.

    ``folder`` holds the table's files; when ``name`` is given only ``<name>.parquet`` in it is read (the layout of a
    warehouse folder), which may be one file or a folder of files.
    """
    # As a pattern the path may name a file as well as a folder; a stream takes a plain path for a folder.
    path = f"{folder.rstrip('/')}/{name}[.]parquet" if name else folder
    schema = spark.read.option("pathGlobFilter", "*.parquet").parquet(path).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, handle: Callable[[DataFrame, int], None],
                        checkpoint: str, *, output_mode: str = "append",
                        every: str | None = None) -> StreamingQuery | None:
    """Process everything available now in micro-batches, then stop.

    Progress and operator state live under ``checkpoint``; rerunning with the same
    checkpoint resumes after the last committed batch.  With ``every`` (for example
    "1 minute") the query keeps running, one micro-batch per interval, and is returned.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if every:
        return writer.trigger(processingTime=every).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return None
