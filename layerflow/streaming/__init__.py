"""Structured Streaming jobs over newly landed page files.

Sources are streaming DataFrames of landed files with ``file_name``,
``landed_at`` and ``body``: ``landed_page_files`` reads a folder of raw page
files as they arrive, and an inbox table of such rows read with
``readStream`` works the same way.  Sinks are written from ``foreachBatch`` so that a
replayed micro-batch rewrites exactly what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layerflow.sources.raw_json import FILE_SCHEMA, page_files


def landed_page_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the page files arriving in ``folder`` as ``file_name``, ``landed_at``, ``body``.

    Each file is read whole; ``landed_at`` is the time the file became
    visible (its modification time), and files are taken oldest first.
    """
    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return page_files(reader.load(folder))
