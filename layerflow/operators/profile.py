"""Column profiles and distribution reports, exact and approximate."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerflow.operators.quality import type_name


def profile_columns(df: DataFrame) -> DataFrame:
    """Type, non-null count and exact distinct count per column, with the row count.

    Each column is counted by itself: a scan that reads only this column, and
    an aggregate that merges equal values in every task before the shuffle.
    """

    def counts(name: str) -> DataFrame:
        values = df.groupBy(F.col(f"`{name}`").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        rows = F.coalesce(F.sum("n"), F.lit(0))
        return values.agg(
            F.lit(name).alias("column_name"),
            F.lit(type_name(df.schema[name].dataType)).alias("data_type"),
            (rows - F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0))).alias("non_null"),
            F.count("value").alias("distinct_values"),
            rows.alias("row_count"),
        )

    return reduce(DataFrame.unionByName, map(counts, df.columns))


# Sketch size (log2 of buckets) for distinct ids: about 0.8% relative
# error, and exact counting while a group is small.
HLL_LG_K = 14
# Rank accuracy of the quartile sketch: rank error at most 1/10,000 of the rows.
QUANTILE_ACCURACY = 10_000


def approx_column_profile(df: DataFrame, quantile_columns: Sequence[str] = ("longitude", "latitude")) -> DataFrame:
    """Approximate distinct count per column and approximate quartiles of numeric columns.

    One pass over the table with fixed-size sketches per column, so the cost
    does not grow with the number of distinct values.  Distinct counts use
    mergeable HLL sketches over each value's text form (distinct values have
    distinct texts), which count small columns exactly.
    """
    cols = df.columns
    numeric = [c for c in quantile_columns if c in cols and isinstance(df.schema[c].dataType, T.NumericType)]
    agg = df.agg(
        *[
            F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c).cast("string"), HLL_LG_K)).alias(f"_d{i}")
            for i, c in enumerate(cols)
        ],
        *[
            F.percentile_approx(F.col(c), [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias(f"_q{c}")
            for c in numeric
        ],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_d{i}").cast("double").alias("approx_distinct"),
                (F.col(f"_q{c}")[0] if c in numeric else F.lit(None)).cast("double").alias("q1"),
                (F.col(f"_q{c}")[1] if c in numeric else F.lit(None)).cast("double").alias("median"),
                (F.col(f"_q{c}")[2] if c in numeric else F.lit(None)).cast("double").alias("q3"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return agg.select(F.inline(rows))




def approx_distinct_by(df: DataFrame, group: Sequence[str], column: str) -> DataFrame:
    """Estimated distinct non-null values of ``column`` per group.

    Uses mergeable HLL sketches: partial sketches are built map-side, so a
    group holding a large share of rows costs one small sketch per task.
    Small groups are counted exactly by the sketch's list mode.
    """
    return df.groupBy(*group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), HLL_LG_K)).cast("double").alias(f"approx_{column}s")
    )


def completeness_by(df: DataFrame, group: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Rows, non-null rows and their share per group and column."""
    agg = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(columns)]
    )
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_nn{i}").alias("non_null")) for i, c in enumerate(columns)]
    )
    return agg.select(*group, "rows", F.inline(rows)).select(
        *group,
        "column_name",
        "rows",
        "non_null",
        F.try_divide(F.col("non_null").cast("double"), F.col("rows")).alias("metric"),
    )


def partition_row_counts(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows per partition value and their share of the table, largest first."""
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(*partition_by).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        *partition_by, "rows", F.try_divide(F.col("rows").cast("double"), total).alias("share")
    ).orderBy(F.col("rows").desc(), *[F.col(c).asc_nulls_first() for c in partition_by])


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows, repeats and null keys included."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a repeatable order.

    ``order_by`` columns lead (ascending, nulls last); every other column
    follows ascending with nulls first, so ties are broken the same way on
    every run.  Spark keeps at most ``n`` rows per task before merging.
    """
    lead = list(order_by or [])
    order = [F.col(c).asc_nulls_last() for c in lead] + [F.col(c).asc_nulls_first() for c in df.columns if c not in lead]
    return df.orderBy(*order).limit(n)
