"""The summary layer: row counts per brewery type and location, now and month by month."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerflow.functions import utc_day
from layerflow.operators.conform import stamp_audit_time
from layerflow.operators.keys import latest_per_key
from layerflow.records import KEY, SUMMARY_DIMENSIONS, UPDATE_AT
from layerflow.sources.tables import write_snapshot


def count_by_dimensions(df: DataFrame, dims: Sequence[str] = SUMMARY_DIMENSIONS, alias: str = "brewery_count") -> DataFrame:
    """Rows per combination of ``dims`` (null is a value of its own); counts rows, not keys."""
    return df.groupBy(*dims).agg(F.count(F.lit(1)).alias(alias))


def brewery_summary(curated: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """The summary rows, stamped with one ``update_at`` for the whole refresh."""
    return stamp_audit_time(count_by_dimensions(curated), UPDATE_AT, at)


def refresh_summary(curated: DataFrame, path: str, at: dt.datetime | None = None) -> bool:
    """Replace the summary table; an empty curated table leaves it as it was.

    The counts are computed once: the write observes its row count and only
    commits the new version when it has rows.
    """
    committed, _ = write_snapshot(brewery_summary(curated, at), path, skip_empty=True)
    return committed


def monthly_summary(raw: DataFrame, dims: Sequence[str] = SUMMARY_DIMENSIONS, key: str = KEY) -> DataFrame:
    """Keys per group at the end of every month, with those gained and lost since the month before.

    A key belongs to the group of its latest row landed until then.  A month
    and group without any key at its end or at the end before has no row.
    Only changes of group are counted and then summed up, so a key that
    stays where it is costs nothing in later months.
    """
    month = F.trunc(utc_day("landed_at"), "month")
    landed = raw.where(F.col(key).isNotNull()).withColumn("_of", F.struct(month.alias("month"), F.col(key).alias("key")))
    group = F.struct(*[F.col(d).alias(d) for d in dims])
    latest = latest_per_key(landed, "_of").select("_of.*", group.alias("group"))
    by_month = Window.partitionBy("key").orderBy("month")
    moves = latest.withColumn("before", F.lag("group").over(by_month)).where(~F.col("group").eqNullSafe(F.col("before")))
    one = lambda side, gained: F.struct(F.col(side).alias("group"), F.lit(gained).alias("gained"), F.lit(1 - gained).alias("lost"))
    sides = moves.select("month", F.inline(F.array(one("group", 1), one("before", 0)))).where(F.col("group").isNotNull())
    changes = sides.groupBy("month", "group").agg(F.sum("gained").alias("gained"), F.sum("lost").alias("lost"))
    of_group = Window.partitionBy("group").orderBy("month")
    last = raw.agg(F.max(month).alias("last"))
    counted = changes.crossJoin(F.broadcast(last)).select(
        "*",
        F.sum(F.col("gained") - F.col("lost")).over(of_group).alias("brewery_count"),
        F.coalesce(F.add_months(F.lead("month").over(of_group), -1), "last").alias("until"),
    )
    # A group that still holds keys has a row for each quiet month up to its next change.
    until = F.when(F.col("brewery_count") > 0, F.col("until")).otherwise(F.col("month"))
    months = F.explode(F.sequence("month", until, F.expr("INTERVAL 1 MONTH"))).alias("_month")
    changed = lambda c: F.when(F.col("_month") == F.col("month"), F.col(c)).otherwise(0).cast("bigint").alias(c)
    return counted.select("*", months).select(
        F.col("_month").alias("month"), *[F.col("group")[d].alias(d) for d in dims], "brewery_count", changed("gained"), changed("lost")
    )
