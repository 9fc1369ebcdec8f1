"""Keyed operators: marks, anti joins, latest versions and change detection.

Keys compare as exact text in plain character order: case and blanks matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerflow.functions import same_values

# Bits of the bitmap that marks new keys: 8 MB.
KEY_SLOTS = 1 << 26


def filter_above_mark(df: DataFrame, key: str, mark: str | None, keep_null_keys_without_mark: bool = True) -> DataFrame:
    """Rows whose key sorts strictly above ``mark``; all rows when there is no mark.

    The comparison is a plain filter, so it reaches the Parquet scan.
    """
    if mark is None:
        return df if keep_null_keys_without_mark else df.where(F.col(key).isNotNull())
    return df.where(F.col(key) > F.lit(mark))


def high_water_mark(df: DataFrame, key: str = "id") -> DataFrame:
    """One row: the greatest non-null key and the number of rows, null keys included."""
    return df.agg(F.max(key).alias(f"max_{key}"), F.count(F.lit(1)).alias("landed_rows"))


def new_records(incoming: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``incoming`` whose key is not among the keys of ``existing``.

    A keyed left anti join: repeats inside ``incoming`` all survive, and a
    null key matches nothing, so its rows always return.  No broadcast is
    forced because the target keeps growing; adaptive execution picks one at
    run time when the key side turns out small.  The known keys are not made
    distinct first: the join does not need it, and without an aggregate below
    the join Spark can split a key that holds many rows.
    """
    known = existing.select(*keys).where(
        F.lit(True) if not keys else _all_not_null(keys)
    )
    unseen = incoming.join(known, list(keys), "left_anti")
    return unseen.select(*incoming.columns)


def without_most_known(incoming: DataFrame, existing: DataFrame, key: str, slots: int = KEY_SLOTS) -> DataFrame:
    """``incoming`` without most rows whose key ``existing`` has; rows with another key or none all stay.

    Put before ``new_records`` where most keys are known, this keeps whole rows
    out of its shuffle.  Here only keys are joined: each new one marks a slot of
    a bitmap, and rows whose slot has no mark are left out.  The bitmap has
    ``slots`` bits at most, however many keys there are.
    """
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(slots))
    known = existing.select(key).where(F.col(key).isNotNull())
    new = incoming.select(key).where(F.col(key).isNotNull()).join(known, key, "left_anti").select(slot.alias("_slot"))
    marks = new.groupBy(F.bitmap_bucket_number("_slot").alias("_part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("_slot")).alias("_marks"))
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substr("_marks", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (at % 8).cast("int")) == 1
    rows = incoming.join(F.broadcast(marks), F.bitmap_bucket_number(slot) == F.col("_part"), "left")
    return rows.where(F.col(key).isNull() | marked).select(*incoming.columns)


def _all_not_null(keys: Sequence[str]) -> Column:
    out = F.lit(True)
    for k in keys:
        out = out & F.col(k).isNotNull()
    return out


def latest_per_key(
    df: DataFrame,
    key: str = "id",
    newest_first: Sequence[str] = ("landed_at", "file_name"),
    drop_null_keys: bool = True,
) -> DataFrame:
    """One row per key: the one greatest in ``newest_first``.

    Remaining ties go to the row whose other columns are smallest in column
    order, nulls first, so the choice is total and repeatable; identical rows
    count once.  ``row_number() == 1`` lets Spark keep only the best row per
    key in every map task before the shuffle, so a key holding a large share
    of the rows is cut down before it reaches a single task.
    """
    others = [c for c in df.columns if c != key and c not in newest_first]
    order = [F.col(c).desc_nulls_last() for c in newest_first] + [
        F.col(c).asc_nulls_first() for c in others
    ]
    source = df.where(F.col(key).isNotNull()) if drop_null_keys else df
    w = Window.partitionBy(key).orderBy(*order)
    return source.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def changed_records(
    incoming: DataFrame,
    reference: DataFrame,
    key: str,
    fields: Sequence[str],
) -> DataFrame:
    """Label each incoming row (one per key) as 'new' or 'updated' against ``reference``.

    ``reference`` holds at most one row per key.  Unchanged keys are left out.
    ``changed_fields`` names the differing ``fields`` in order (nulls equal
    each other); it is empty for new keys.
    """
    ref = reference.select(
        F.col(key).alias("_ref_key"), *[F.col(f).alias(f"_ref_{f}") for f in fields]
    )
    joined = incoming.join(ref, F.col(key) == F.col("_ref_key"), "left")
    diffs = F.filter(
        F.array(*[F.when(~F.col(f).eqNullSafe(F.col(f"_ref_{f}")), F.lit(f)) for f in fields]),
        lambda x: x.isNotNull(),
    )
    labelled = joined.select(
        F.col(key),
        F.when(F.col("_ref_key").isNull(), F.lit("new")).otherwise(F.lit("updated")).alias("change"),
        F.when(F.col("_ref_key").isNull(), F.array().cast("array<string>")).otherwise(diffs).alias("changed_fields"),
    )
    return labelled.where((F.col("change") == "new") | (F.size("changed_fields") > 0))


def rows_without_equal(candidates: DataFrame, existing: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Rows of ``candidates`` that equal no ``existing`` row of their key on all ``fields``, in one join on the key."""
    known = existing.select(*[F.col(f).alias(f"_known_{f}") for f in fields])
    same = same_values([F.col(f) for f in fields], [F.col(f"_known_{f}") for f in fields])
    return candidates.join(known, (F.col(key) == F.col(f"_known_{key}")) & same, "left_anti")


def compare_tables(source: DataFrame, stored: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """One row per non-null key of either table: (key, in_source, in_stored, same).

    ``same`` is true when some stored row equals the source's row on all ``fields``.
    """
    one = source.where(F.col(key).isNotNull()).select(*[F.col(f).alias(f"_s_{f}") for f in fields])
    two = stored.where(F.col(key).isNotNull()).select(*[F.col(f).alias(f"_t_{f}") for f in fields])
    pairs = one.join(two, F.col(f"_s_{key}") == F.col(f"_t_{key}"), "full_outer")
    return pairs.groupBy(F.coalesce(f"_s_{key}", f"_t_{key}").alias(key)).agg(
        F.bool_or(F.col(f"_s_{key}").isNotNull()).alias("in_source"),
        F.bool_or(F.col(f"_t_{key}").isNotNull()).alias("in_stored"),
        F.bool_or(same_values([F.col(f"_s_{f}") for f in fields], [F.col(f"_t_{f}") for f in fields])).alias("same"),
    )
