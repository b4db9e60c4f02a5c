"""Tables read as streams of appended files, and batches processed until all files are read."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from facturo.sinks.writers import is_file


def stream_table(
    spark: SparkSession, path: str, schema: StructType | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The Parquet table at ``path`` as a stream of appended files.

    A table stored as a single file is watched through its folder, with a
    file-name filter, since file streams watch folders. Without a ``schema``
    the table has that of its present files.
    """
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_batches(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand all that has arrived to ``process``, batch by batch, and stop; the next call goes on from there."""
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
