"""Audits of the raw layer: per-file statistics, repeats, versions, late files,
landing runs and field drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerflow.functions import file_name_time, is_number_text, parse_number, same_values
from layerflow.operators.conform import conform_records
from layerflow.operators.ordering import with_previous
from layerflow.records import RECORD_FIELDS, VALUE_FIELDS
from layerflow.sources.raw_json import field_kind, json_kind, parse_bodies

# A file is late when it became visible more than this long after its name time.
LATE_AFTER_SECONDS = 3600


def _late(landed_at: str, name_time: str) -> F.Column:
    delay = F.unix_micros(F.col(landed_at)) - F.unix_micros(F.col(name_time))
    return delay > F.lit(LATE_AFTER_SECONDS * 1_000_000)


def landed_file_audit(raw: DataFrame, key: str = "id") -> DataFrame:
    """Per landed file: records, distinct and null keys, key range, and lateness."""
    per_file = raw.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.col(key)).alias("ids"),
        F.count_if(F.col(key).isNull()).alias("null_ids"),
        F.min(key).alias("min_id"),
        F.max(key).alias("max_id"),
    )
    return per_file.select(
        "file_name",
        "landed_at",
        file_name_time("file_name").alias("name_time"),
        "records",
        "ids",
        "null_ids",
        "min_id",
        "max_id",
    ).withColumn("late", _late("landed_at", "name_time"))


def versions_per_key(raw: DataFrame, key: str = "id", fields: Sequence[str] = VALUE_FIELDS) -> DataFrame:
    """Per non-null key: landings, files, distinct versions of ``fields`` and first/last landing."""
    return (
        raw.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("landings"),
            F.count_distinct("file_name").alias("files"),
            F.count_distinct(F.struct(*[F.col(f) for f in fields])).alias("versions"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
    )


def exact_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Rows repeated verbatim (all columns equal, nulls equal), with their copy count."""
    return (
        raw.groupBy(*raw.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("file_name", "id", "copies")
    )


def duplicate_key_report(
    curated: DataFrame, key: str = "id", fields: Sequence[str] = RECORD_FIELDS, stamp: str = "ingestion_at"
) -> DataFrame:
    """Keys stored in two or more rows: row count, distinct versions and ingestion range."""
    return (
        curated.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*[F.col(f) for f in fields])).alias("versions"),
            F.min(stamp).alias(f"first_{stamp}"),
            F.max(stamp).alias(f"last_{stamp}"),
        )
        .where(F.col("rows") >= 2)
    )


def null_key_rows(df: DataFrame, table_name: str, key: str = "id", fields: Sequence[str] = VALUE_FIELDS) -> DataFrame:
    """One row: all rows, rows without a key, and distinct records among those."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(key).isNull()).alias("null_id_rows"),
        F.count_distinct(F.when(F.col(key).isNull(), F.struct(*[F.col(f) for f in fields]))).alias(
            "distinct_null_records"
        ),
    ).select(F.lit(table_name).alias("table_name"), "*")


def unparseable_coordinates(
    raw: DataFrame, longitude: str = "longitude", latitude: str = "latitude"
) -> DataFrame:
    """Rows whose coordinate text is no number or a number outside the valid range."""
    lon_bad_text = F.col(longitude).isNotNull() & ~is_number_text(longitude)
    lat_bad_text = F.col(latitude).isNotNull() & ~is_number_text(latitude)
    lon = parse_number(longitude)
    lat = parse_number(latitude)
    lon_out = lon.isNotNull() & ((lon < -180) | (lon > 180))
    lat_out = lat.isNotNull() & ((lat < -90) | (lat > 90))
    problem = (
        F.when(lon_bad_text | lat_bad_text, F.lit("not_a_number"))
        .when(lon_out | lat_out, F.lit("out_of_range"))
    )
    return raw.select("file_name", "id", longitude, latitude, problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def late_files(raw: DataFrame, landed: DataFrame) -> DataFrame:
    """Files visible more than an hour after their name time, across raw and newly landed files.

    Records count the raw rows of a file, or the records parsed from a newly
    landed body (0 when it is invalid).
    """
    raw_files = raw.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("raw_records")
    )
    parsed = parse_bodies(landed)
    new_files = parsed.groupBy("file_name").agg(
        F.max("landed_at").alias("new_landed_at"),
        F.sum(F.when(F.col("objects").isNotNull(), F.size("objects")).otherwise(0)).alias("new_records"),
    )
    files = raw_files.join(new_files, "file_name", "full_outer")
    name_time = file_name_time("file_name")
    landed_at = F.greatest(F.col("landed_at"), F.col("new_landed_at"))
    delay = (F.unix_micros(landed_at) - F.unix_micros(name_time)) / F.lit(1_000_000.0)
    return files.select(
        "file_name",
        name_time.alias("name_time"),
        landed_at.alias("landed_at"),
        delay.alias("delay_seconds"),
        F.coalesce(F.col("raw_records"), F.col("new_records"), F.lit(0)).cast("long").alias("records"),
    ).where(F.col("delay_seconds") > LATE_AFTER_SECONDS)


def raw_schema_drift(landed: DataFrame, fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """Valid landed files whose records bring extra fields, lack contract fields or send
    numeric coordinates."""
    parsed = parse_bodies(landed).where(F.col("objects").isNotNull())
    objs = parsed.select("file_name", F.explode("objects").alias("_obj"))
    keys = F.map_keys(F.try_variant_get(F.col("_obj"), "$", "map<string,variant>"))
    per_record = objs.select(
        "file_name",
        keys.alias("_keys"),
        (
            (F.coalesce(field_kind(F.col("_obj"), "longitude"), F.lit("")) == "number")
            | (F.coalesce(field_kind(F.col("_obj"), "latitude"), F.lit("")) == "number")
        ).alias("_numeric"),
    )
    contract = F.array(*[F.lit(f) for f in fields])
    per_file = per_record.groupBy("file_name").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_keys")))).alias("_present"),
        F.max("_numeric").alias("numeric_coordinates"),
    )
    # Files with no records (empty arrays) hold every field nowhere.
    files = parsed.select("file_name").distinct().join(per_file, "file_name", "left")
    present = F.coalesce(F.col("_present"), F.array().cast("array<string>"))
    out = files.select(
        "file_name",
        F.array_sort(F.array_except(present, contract)).alias("extra_fields"),
        F.array_sort(F.array_except(contract, present)).alias("missing_fields"),
        F.coalesce(F.col("numeric_coordinates"), F.lit(False)).alias("numeric_coordinates"),
    )
    return out.where(
        (F.size("extra_fields") > 0) | (F.size("missing_fields") > 0) | F.col("numeric_coordinates")
    )


def infer_raw_schema(landed: DataFrame) -> DataFrame:
    """Per top-level field of valid landed records: JSON kinds seen, non-null count and files."""
    parsed = parse_bodies(landed).where(F.col("objects").isNotNull())
    objs = parsed.select("file_name", F.explode("objects").alias("_obj"))
    entries = objs.select(
        "file_name",
        F.explode(F.try_variant_get(F.col("_obj"), "$", "map<string,variant>")).alias("field_name", "_v"),
    ).select("file_name", "field_name", json_kind(F.col("_v")).alias("_kind"))
    return entries.groupBy("field_name").agg(
        F.array_sort(F.collect_set("_kind")).alias("kinds"),
        F.count("_kind").alias("non_null"),
        F.count_distinct("file_name").alias("files"),
    )


def landed_records_per_day(landed: DataFrame) -> DataFrame:
    """Files, records, invalid and late files per UTC day of the file name time (batch form)."""
    parsed = parse_bodies(landed.dropDuplicates(["file_name"]))
    day = F.to_date(F.substring("file_name", 1, 10), "yyyy_MM_dd")
    return (
        parsed.withColumn("name_time", file_name_time("file_name"))
        .groupBy(day.alias("day"))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum(F.when(F.col("objects").isNotNull(), F.size("objects")).otherwise(0)).cast("long").alias("records"),
            F.count_if(F.col("objects").isNull()).alias("invalid_files"),
            F.count_if(_late("landed_at", "name_time")).alias("late_files"),
        )
    )


# Successive files of one landing run are at most this far apart in name time.
RUN_GAP_MICROS = 10 * 60 * 1_000_000


def landing_runs(raw: DataFrame, key: str = "id") -> DataFrame:
    """Group landed files into runs and summarise each run.

    Files are ordered by name time; a run continues while successive files
    are at most ten minutes apart.  Runs are found on ten-minute buckets
    first: files inside one bucket are always in the same run, and the
    number of buckets is bounded by the time span, not by the data volume.
    The id order of a run compares each file with its predecessor, found
    through a distributed global rank.
    """
    files = raw.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"), F.min(key).alias("min_id"), F.max(key).alias("max_id")
    ).withColumn("_t", F.unix_micros(file_name_time("file_name")))
    files = files.withColumn("_bucket", F.floor(F.col("_t") / F.lit(RUN_GAP_MICROS)))
    buckets = files.groupBy("_bucket").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    # Buckets are few (one per ten minutes of history), so one ordered window is bounded.
    order = Window.orderBy("_bucket")
    starts = F.when(
        F.lag("_last").over(order).isNull() | (F.col("_first") - F.lag("_last").over(order) > RUN_GAP_MICROS), 1
    ).otherwise(0)
    runs = buckets.withColumn("_start", starts).withColumn(
        "_run_first", F.max(F.when(F.col("_start") == 1, F.col("_first"))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    ).select("_bucket", "_run_first")
    files = files.join(runs, "_bucket")
    linked = with_previous(files, [F.col("_t").asc(), F.col("file_name").asc()], ["_run_first", "min_id", "max_id"])
    same_run = F.coalesce(F.col("prev__run_first") == F.col("_run_first"), F.lit(False))
    asc_ok = ~same_run | (F.col("min_id") > F.col("prev_max_id"))
    desc_ok = ~same_run | (F.col("max_id") < F.col("prev_min_id"))
    per_run = linked.groupBy("_run_first").agg(
        F.min("_t").alias("_started"),
        F.max("_t").alias("_ended"),
        F.count(F.lit(1)).alias("files"),
        F.sum("records").alias("records"),
        F.bool_and(F.coalesce(asc_ok, F.lit(False))).alias("_asc"),
        F.bool_and(F.coalesce(desc_ok, F.lit(False))).alias("_desc"),
    )
    first_run_of_key = (
        raw.where(F.col(key).isNotNull())
        .select(key, F.unix_micros(file_name_time("file_name")).alias("_t"))
        .withColumn("_bucket", F.floor(F.col("_t") / F.lit(RUN_GAP_MICROS)))
        .join(runs, "_bucket")
        .groupBy(key)
        .agg(F.min("_run_first").alias("_run_first"))
        .groupBy("_run_first")
        .agg(F.count(F.lit(1)).alias("new_ids"))
    )
    return per_run.join(first_run_of_key, "_run_first", "left").select(
        F.timestamp_micros("_started").alias("started"),
        F.timestamp_micros("_ended").alias("ended"),
        "files",
        "records",
        F.coalesce(F.col("new_ids"), F.lit(0)).cast("long").alias("new_ids"),
        F.when(F.col("_asc"), F.lit("ascending")).when(F.col("_desc"), F.lit("descending")).otherwise(F.lit("mixed")).alias("order"),
    )



def version_history(raw: DataFrame, key: str = "id") -> DataFrame:
    """Every version of every non-null key with the time span in which it was current.

    A landing time counts once per key: its row with the greatest file name,
    then the smallest other fields, nulls first.  A version starts where any
    record field differs from the landing before, so a return to earlier
    values is a new version, and landing the same values again is none.
    """
    others = [c for c in raw.columns if c not in (key, "landed_at", "file_name")]
    best = Window.partitionBy(key, "landed_at").orderBy(
        F.col("file_name").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in others]
    )
    landings = raw.where(F.col(key).isNotNull()).withColumn("_pick", F.row_number().over(best)).where("_pick = 1")
    typed = conform_records(landings, keep=("landed_at",))
    in_time = Window.partitionBy(key).orderBy("landed_at")
    values = F.struct(*[c for c in typed.columns if c != "landed_at"])
    starts = typed.withColumn("_before", F.lag(values).over(in_time)).where(~F.col("_before").eqNullSafe(values))
    return starts.select(
        key,
        F.row_number().over(in_time).cast("bigint").alias("version"),
        *[c for c in typed.columns if c not in (key, "landed_at")],
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(in_time).alias("valid_to"),
    )


def trace_origins(stored: DataFrame, raw: DataFrame, fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """Every stored row with the page file it came from: id, ingestion_at, file_name, landed_at.

    The origin is the first landed raw record that equals the row on all
    ``fields`` once typed, nulls being equal; without one both columns are null.
    Equal raw records are reduced to their first landing before the join, which
    moves rows by one hash and then compares the fields themselves.
    """
    typed = conform_records(raw, keep=("landed_at", "file_name"))
    first = typed.groupBy(*fields).agg(F.min(F.struct("landed_at", "file_name")).alias("_first"))
    first = first.select(F.xxhash64(*fields).alias("_hash"), "_first", *[F.col(f).alias(f"_raw_{f}") for f in fields])
    same = same_values([F.col(f) for f in fields], [F.col(f"_raw_{f}") for f in fields])
    rows = stored.withColumn("_own", F.xxhash64(*fields)).join(first, (F.col("_own") == F.col("_hash")) & same, "left")
    return rows.select("id", "ingestion_at", F.col("_first.file_name").alias("file_name"), F.col("_first.landed_at").alias("landed_at"))
