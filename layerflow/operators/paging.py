"""Paged reads of a key-ordered directory, as the source API serves them.

A table standing for the API is paged by its global key order; the
incremental read keeps keys above a mark, which lead the descending order,
so stopping at the first page without any is the same as filtering first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.operators.keys import filter_above_mark
from layerflow.operators.ordering import page_of, with_global_rank


def paged_full_scan(source: DataFrame, key: str = "id", per_page: int = 200) -> DataFrame:
    """Every record with its page in ascending key order; the result does not depend on
    how many tasks read it, except for the page column when ``per_page`` changes."""
    ranked = with_global_rank(source, [F.col(key).asc()], "_rank")
    return ranked.select(page_of("_rank", per_page).alias("page"), *source.columns)


def paged_incremental_scan(
    source: DataFrame, key: str = "id", mark: str | None = None, per_page: int = 50
) -> DataFrame:
    """Records above ``mark`` with their page in descending key order.

    Keys above the mark lead the descending order, so their ranks among
    themselves are their ranks in the whole source; the filter runs first
    and reaches the scan.  A null mark returns every record.
    """
    above = filter_above_mark(source, key, mark)
    ranked = with_global_rank(above, [F.col(key).desc()], "_rank")
    return ranked.select(page_of("_rank", per_page).alias("page"), *source.columns)


def replay_moving_mark(
    source: DataFrame, key: str = "id", mark: str | None = None, per_page: int = 50
) -> DataFrame:
    """Replay incremental runs whose mark is overwritten after every page, until a run lands nothing.

    A run keeps the keys above the mark, read in descending pages; after each
    page the mark becomes that page's largest key, so the last page wins and
    the next run sees the keys above it again.  With ``n`` qualifying keys
    and ``P = ceil(n / per_page)`` pages, run 1 lands ``n``, run ``k >= 2``
    lands ``per_page * (P - k + 1)``, and run ``k <= P`` leaves the mark at
    the first key of page ``P - k + 1``.  Run ``P + 1`` lands nothing.  So
    the runs follow from the first key of every page, without replaying them
    one after another.
    """
    above = filter_above_mark(source.select(key), key, mark).where(F.col(key).isNotNull())
    ranked = with_global_rank(above, [F.col(key).desc()], "_rank")
    n = ranked.select(F.count(F.lit(1))).scalar()
    pages = F.ceil(n / F.lit(per_page))
    page = page_of("_rank", per_page)
    firsts = ranked.where(F.col("_rank") == (page - F.lit(1)) * F.lit(per_page) + F.lit(1))
    per_run = firsts.select(
        (pages - page + F.lit(1)).cast("long").alias("run"),
        F.when(page == pages, n).otherwise(F.lit(per_page) * page).cast("long").alias("landed"),
        F.col(key).alias("mark_after"),
    )
    top = ranked.where(F.col("_rank") == 1).select(F.col(key))
    spark = source.sparkSession
    last = spark.range(1).select(
        (pages + F.lit(1)).cast("long").alias("run"),
        F.lit(0).cast("long").alias("landed"),
        F.coalesce(top.scalar(), F.lit(mark).cast("string")).alias("mark_after"),
    )
    return per_run.unionByName(last)
