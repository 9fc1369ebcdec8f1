"""Following the directory as a stream: new records are landed, then curated.

The stream's position is the largest key landed.  Every micro-batch lands its
records as raw page files named by the time of the batch, appends the ids that
the curated table lacks, and notes what it did in a log.  Spark keeps that time
with the batch, so a batch that runs again after a failure finds the pages and
rows it wrote before and adds only what is missing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from layerflow.functions import page_file_name
from layerflow.operators.paging import paged_full_scan
from layerflow.plans.curate import curate_into
from layerflow.records import CURATED_SCHEMA, FULL_PAGE_SIZE, INGESTION_AT, KEY, PARTITION_COLUMNS, RECORD_FIELDS
from layerflow.session import stored_once
from layerflow.sources.paged import DirectoryApiSource
from layerflow.sources.raw_json import land_page_files
from layerflow.sources.tables import path_exists, read_or_init_table

LOG_SCHEMA = ", ".join(f"{f} string" for f in RECORD_FIELDS) + ", appended boolean, batch_id bigint"


@dataclass(frozen=True)
class FollowTargets:
    """Where the stream writes: raw page files, curated table and log of landed records."""

    raw: str
    curated: str
    log: str


def land_batch(batch: DataFrame, batch_id: int, t: FollowTargets) -> None:
    """Land and curate the records of one micro-batch, each once even if the batch runs again."""
    spark = batch.sparkSession
    rows = stored_once(batch.select(*RECORD_FIELDS, "batch_at"), f"listed-{batch_id}")
    first = rows.select(F.unix_micros("batch_at").alias("micros")).first()
    if first is None:
        return
    at = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=first["micros"])
    earlier = read_or_init_table(spark, t.curated, CURATED_SCHEMA, PARTITION_COLUMNS)
    # Rows stamped with this batch's time are its own from an earlier try.
    known = earlier.where(~F.col(INGESTION_AT).eqNullSafe(F.lit(at).cast("timestamp"))).select(F.col(KEY).alias("_known")).distinct()
    logged = rows.join(known, F.col(KEY) == F.col("_known"), "left").select(
        *RECORD_FIELDS, F.col("_known").isNull().alias("appended"), F.lit(batch_id).cast("bigint").alias("batch_id")
    )
    logged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(t.log)
    pages = paged_full_scan(rows.select(*RECORD_FIELDS), KEY, FULL_PAGE_SIZE)
    named = pages.withColumn("file_name", page_file_name(at, "page"))
    land_page_files(named.drop("page"), t.raw, resume=True)
    raw = named.select("file_name", F.lit(at).cast("timestamp").alias("landed_at"), *RECORD_FIELDS)
    curate_into(raw, t.curated, at)


def follow_directory(spark: SparkSession, url: str, targets: FollowTargets, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start following the directory at ``url`` (with ``{page}`` and ``{per_page}``) from the last landed record on."""
    spark.dataSource.register(DirectoryApiSource)
    listed = spark.readStream.format("directory_api").option("url", url).option("per_page", FULL_PAGE_SIZE).load()
    writer = (
        listed.withColumn("batch_at", F.current_timestamp())
        .writeStream.foreachBatch(lambda b, i: land_batch(b, i, targets))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 minutes")
    return writer.start()


def followed_records(spark: SparkSession, log: str) -> DataFrame:
    """Every record the stream landed, with whether it was new to the curated table and the batch that landed it."""
    if not path_exists(spark, log):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(log)
