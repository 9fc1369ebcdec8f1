"""Repairing the curated table from a full scan of the directory.

The directory decides what the table holds: one row per listed record.  A
stored row stays when it equals the record of its id; every other stored row
goes to an archive with the reason and time of its removal.

The archive is written first and the table is then replaced by one commit.
Archived rows carry the number of their repair, and ``archived_rows`` returns
those whose repair was committed.  A run that stops half-way therefore leaves
the table as it was and archives nothing.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerflow.functions import same_values
from layerflow.operators.conform import conform_records
from layerflow.operators.layout import cluster_for_write
from layerflow.records import INGESTION_AT, KEY, PARTITION_COLUMNS, RECORD_FIELDS
from layerflow.session import stored_once
from layerflow.sources.tables import COMMITS, as_stored, path_exists, scan_table, write_snapshot

NO_KEY, DELISTED, OUTDATED, REPEATED = "no id", "no longer listed", "another version", "repeated"


@dataclass(frozen=True)
class Repair:
    """How many stored rows were archived and how many listed records were added."""

    archived: int
    added: int


def classify_stored(stored: DataFrame, listed: DataFrame, key: str = KEY) -> DataFrame:
    """The distinct stored rows with their number ``copies`` and the ``reason`` to remove them.

    Without a reason a row equals the listed record of its key; of several such
    rows the one ingested first is kept, the others are repeats.  Copies are
    counted before any row is moved by its key, so a key with many copies
    stays small.
    """
    rows = stored.groupBy(*stored.columns).agg(F.count(F.lit(1)).alias("copies"))
    known = listed.select(*[F.col(f).alias(f"_l_{f}") for f in RECORD_FIELDS])
    same = same_values([F.col(f) for f in RECORD_FIELDS], [F.col(f"_l_{f}") for f in RECORD_FIELDS])
    keyed = rows.where(F.col(key).isNotNull()).join(known, F.col(key) == F.col(f"_l_{key}"), "left")
    reason = F.when(F.col(f"_l_{key}").isNull(), F.lit(DELISTED)).when(~same, F.lit(OUTDATED))
    judged = keyed.select(*rows.columns, reason.alias("reason"))
    others = [c for c in stored.columns if c not in RECORD_FIELDS and c != INGESTION_AT]
    first = Window.partitionBy(key, "reason").orderBy(INGESTION_AT, *others)
    repeat = F.col("reason").isNull() & (F.row_number().over(first) > 1)
    judged = judged.withColumn("reason", F.when(repeat, F.lit(REPEATED)).otherwise(F.col("reason")))
    return judged.unionByName(rows.where(F.col(key).isNull()).withColumn("reason", F.lit(NO_KEY)))


def repair_from_directory(
    directory: DataFrame,
    curated_path: str,
    archive_path: str,
    at: dt.datetime | None = None,
    earlier: DataFrame | None = None,
    partition_by: Sequence[str] = PARTITION_COLUMNS,
    key: str = KEY,
) -> Repair:
    """Make the curated table equal the directory; archive every stored row that leaves it.

    New and changed records are stamped with ``at``; rows that stay keep their
    time and the columns added to the table.  Nothing is written when the table
    equals the directory already.  ``earlier`` holds the stored rows of a table
    that is kept elsewhere and is to be repaired into ``curated_path``.
    """
    spark = directory.sparkSession
    at = at or dt.datetime.now(dt.timezone.utc)
    stored = as_stored(scan_table(spark, curated_path) if earlier is None else earlier, partition_by)
    listed = as_stored(conform_records(directory), partition_by)
    judged = stored_once(classify_stored(stored, listed, key), "judged-rows")
    # Of a row that stays one copy stays; its other copies are repeats.
    leaving = judged.withColumn("copies", F.col("copies") - F.col("reason").isNull().cast("int")).where("copies > 0")
    archived = int(leaving.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0])

    extra = [c for c in stored.columns if c not in RECORD_FIELDS]
    staying = judged.where(F.col("reason").isNull()).select(F.col(key).alias("_kept"), *extra)
    repaired = listed.join(staying, F.col(key) == F.col("_kept"), "left")
    stamped = F.coalesce(F.col(INGESTION_AT), F.lit(at).cast("timestamp")).alias(INGESTION_AT)
    repaired = stored_once(
        repaired.select(*RECORD_FIELDS, stamped, *[c for c in extra if c != INGESTION_AT], F.col("_kept").isNull().alias("_added")),
        "repaired",
    )
    added = repaired.where("_added").count()
    if earlier is None and not archived and not added:
        return Repair(0, 0)
    number = time.time_ns()
    rows = leaving.select(
        *stored.columns,
        F.coalesce("reason", F.lit(REPEATED)).alias("reason"),
        F.lit(at).cast("timestamp").alias("removed_at"),
        F.lit(number).alias("repair"),
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("_copy"),
    )
    rows.drop("_copy").write.mode("append").parquet(archive_path)
    write_snapshot(cluster_for_write(repaired.drop("_added"), partition_by), curated_path, partition_by, tag=number)
    return Repair(archived, added)


def archived_rows(spark: SparkSession, curated_path: str, archive_path: str) -> DataFrame:
    """The stored rows that repairs removed, with ``reason`` and ``removed_at``."""
    held = spark.read.option("mergeSchema", True).parquet(archive_path)
    commits = f"{curated_path.rstrip('/')}/{COMMITS}"
    if not path_exists(spark, commits):
        return held.limit(0).drop("repair")
    committed = spark.read.parquet(commits).select(F.col("tag").alias("repair"))
    return held.join(committed, "repair", "left_semi").drop("repair")
