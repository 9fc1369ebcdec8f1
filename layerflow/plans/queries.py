"""Named queries over a folder of layer tables.

Each function takes a ``SparkSession`` and the folder holding the tables as
``<name>.parquet`` and returns a DataFrame without collecting it.  The tables
are the directory source (``brewery_source``), the raw layer
(``raw_brewery_records``), newly arrived page files (``landed_files``), a raw
folder that several collectors filled (``raw_uploads``), the curated table (``curated_breweries``), the saved checkpoint
(``ingest_state``), the schema contract (``schema_contract``) and the
quality suite (``quality_rules``).

Time-stamping queries take ``at``; by default it is pinned to
``DEFAULT_AT`` so their results repeat from run to run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerflow.functions import iso_text
from layerflow.operators import audit, keys, layout, listings, metric_store, nearby, paging, profile, quality
from layerflow.operators.conform import conform_records
from layerflow.plans import curate, ingest, jobs, repair, summary
from layerflow.records import (
    CURATED_SCHEMA,
    KEY,
    LATE_FIELDS,
    PARTITION_COLUMNS,
    RECORD_FIELDS,
    REQUIRED_COLUMNS,
    TEXT_RECORD_SCHEMA,
    VALUE_FIELDS,
)
from layerflow.session import stored_once, work_path
from layerflow.sources import raw_json, tables

# The curated columns and the field that the source added later.
REPLAYED_SCHEMA = T.StructType([*CURATED_SCHEMA.fields, *[T.StructField(c, T.StringType()) for c in LATE_FIELDS]])

DEFAULT_AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

SOURCE = "brewery_source"
RAW = "raw_brewery_records"
CURATED = "curated_breweries"
LANDED = "landed_files"
UPLOADS = "raw_uploads"
STATE = "ingest_state"
CONTRACT = "schema_contract"
RULES = "quality_rules"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tables.load_table(spark, folder, name)


def saved_mark(spark: SparkSession, folder: str) -> str | None:
    """The saved mark of the checkpoint table (its newest row); None when there is none."""
    return ingest.read_mark(spark, f"{folder.rstrip('/')}/{STATE}.parquet").mark


def contract_schema(spark: SparkSession, folder: str) -> T.StructType:
    """The curated schema the contract table describes, in position order."""
    rows = _t(spark, folder, CONTRACT).orderBy("position").collect()
    ddl = ", ".join(f"`{r['column_name']}` {r['data_type']}" for r in rows)
    return spark.createDataFrame([], ddl).schema


# Casting and keys ---------------------------------------------------------


def conform_raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records cast to the curated contract: 16 fields, coordinates as doubles."""
    return conform_records(_t(spark, folder, RAW))


def new_record_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose id is not in the curated table, repeats and null ids kept."""
    return keys.new_records(_t(spark, folder, RAW), _t(spark, folder, CURATED), ["id"])


def dedupe_latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The latest landed raw row of every non-null id."""
    return keys.latest_per_key(_t(spark, folder, RAW), "id")


def changed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Latest raw versions labelled new or updated against the newest curated row of their id."""
    latest = curate.latest_conformed(_t(spark, folder, RAW))
    reference = keys.latest_per_key(_t(spark, folder, CURATED), "id", newest_first=("ingestion_at",))
    return keys.changed_records(latest, reference, "id", VALUE_FIELDS)


def upsert_latest_versions(spark: SparkSession, folder: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """The curated table, stored by location, after merging in the latest raw version of every id.

    Partition folders keep an empty country, state or city as null, so empty counts as null throughout.
    """
    merged = curate.merge_latest_versions(
        _t(spark, folder, CURATED), _t(spark, folder, RAW), at, partition_by=PARTITION_COLUMNS
    )
    merged = stored_once(merged, "merged")
    target = work_path(spark, "merged-curated")
    tables.write_snapshot(layout.cluster_for_write(merged, PARTITION_COLUMNS), target, PARTITION_COLUMNS)
    return tables.scan_table(spark, target, merged.schema)


def rebuild_curated_from_raw(spark: SparkSession, folder: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Replace the curated table by one rebuilt from all raw records: one latest typed row per id."""
    return curate.replace_curated(_t(spark, folder, RAW), work_path(spark, "rebuilt-curated"), at)


def read_or_init_curated(spark: SparkSession, folder: str) -> DataFrame:
    """The curated table, or a new empty one with the contract schema when it is missing."""
    schema = contract_schema(spark, folder)
    return tables.read_or_init_table(spark, f"{folder.rstrip('/')}/{CURATED}.parquet", schema, PARTITION_COLUMNS)


def cluster_partitions_for_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the curated table partitioned by location and list rows and files per partition."""
    target = work_path(spark, "clustered-curated")
    curated = _t(spark, folder, CURATED)
    layout.partitioned_writer(layout.cluster_for_write(curated, PARTITION_COLUMNS), PARTITION_COLUMNS).parquet(target)
    return tables.partition_files(spark, target, PARTITION_COLUMNS, curated.schema)


# Paging and marks -------------------------------------------------------------


def paged_source_scan(spark: SparkSession, folder: str, per_page: int = 200) -> DataFrame:
    """Every source record with its page in ascending id order."""
    return paging.paged_full_scan(_t(spark, folder, SOURCE).select(*RECORD_FIELDS), "id", per_page)


def descending_pages_above_mark(
    spark: SparkSession, folder: str, per_page: int = 50, mark: str | None = None
) -> DataFrame:
    """Source records above the saved mark with their page in descending id order."""
    mark = saved_mark(spark, folder) if mark is None else mark
    return paging.paged_incremental_scan(_t(spark, folder, SOURCE).select(*RECORD_FIELDS), "id", mark, per_page)


def records_above_mark(spark: SparkSession, folder: str, mark: str | None = None) -> DataFrame:
    """Raw rows whose id sorts strictly above the saved mark."""
    mark = saved_mark(spark, folder) if mark is None else mark
    return keys.filter_above_mark(_t(spark, folder, RAW), "id", mark)


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """The largest landed id and the number of landed rows."""
    return keys.high_water_mark(_t(spark, folder, RAW), "id")


def next_saved_mark(spark: SparkSession, folder: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """The checkpoint an incremental run saves: the higher of the old mark and the batch's top id."""
    mark = saved_mark(spark, folder)
    return ingest.next_mark(_t(spark, folder, SOURCE), mark).select(
        "max_id", F.lit(iso_text(at)).alias("timestamp")
    )


def incremental_runs_until_stable(spark: SparkSession, folder: str) -> DataFrame:
    """Replay of incremental runs whose mark moves backwards, until one lands nothing."""
    return paging.replay_moving_mark(_t(spark, folder, SOURCE), "id", saved_mark(spark, folder), 50)


def mark_position_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the saved mark lies below landed ids, so the next run re-lands records."""
    mark = saved_mark(spark, folder)
    raw = _t(spark, folder, RAW).where(F.col("id").isNotNull())
    above = raw if mark is None else raw.where(F.col("id") > F.lit(mark))
    top = raw.agg(F.max("id").alias("max_landed_id"))
    count = above.agg(F.count_distinct("id").alias("ids_above_mark"))
    return top.select(
        F.lit(mark).cast("string").alias("saved_mark"),
        "max_landed_id",
        count.scalar().alias("ids_above_mark"),
    ).withColumn("behind", F.col("ids_above_mark") > 0)


# Landing ------------------------------------------------------------------------


def land_raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """Land the raw records as new JSON files and read the folder back."""
    target = work_path(spark, "landed-json")
    raw_json.land_raw_json(_t(spark, folder, RAW).select(*RECORD_FIELDS), target)
    return raw_json.scan_raw_json(spark, target, TEXT_RECORD_SCHEMA)


def ingest_directory(spark: SparkSession, folder: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Checkpointed landing from the saved mark; returns the landed records with page and file."""
    state_path = f"{folder.rstrip('/')}/{STATE}.parquet"
    landing = ingest.ingest_directory(
        _t(spark, folder, SOURCE),
        raw_path=work_path(spark, "raw-pages"),
        state_path=state_path,
        at=at,
        save_state_path=work_path(spark, "ingest-state"),
    )
    return landing.records


def full_directory_load(spark: SparkSession, folder: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """First run: land every source record in ascending pages of 200."""
    landing = ingest.ingest_directory(
        _t(spark, folder, SOURCE),
        raw_path=work_path(spark, "raw-pages"),
        state_path=work_path(spark, "ingest-state"),
        at=at,
    )
    return landing.records


def parse_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the valid newly landed page files."""
    records, _ = raw_json.parse_landed_files(_t(spark, folder, LANDED))
    return records.drop("pos")


def landed_file_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Newly landed page files whose body is not valid, with the reason."""
    _, quarantine = raw_json.parse_landed_files(_t(spark, folder, LANDED))
    return quarantine


def infer_raw_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level fields of newly landed records with their JSON kinds and frequency."""
    return audit.infer_raw_schema(_t(spark, folder, LANDED))


def raw_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files whose records drift from the 16-field contract."""
    return audit.raw_schema_drift(_t(spark, folder, LANDED))


def landed_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw file: records, ids, key range and lateness."""
    return audit.landed_file_audit(_t(spark, folder, RAW))


def late_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and newly landed files visible more than an hour after their name time."""
    return audit.late_files(_t(spark, folder, RAW), _t(spark, folder, LANDED))


def landing_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Landing runs found from file name times, with mode, size and new ids."""
    return audit.landing_runs(_t(spark, folder, RAW))


def raw_versions_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per id: landings, files, distinct versions and first/last landing."""
    return audit.versions_per_key(_t(spark, folder, RAW))


def brewery_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every brewery with the time span in which it was current."""
    return audit.version_history(_t(spark, folder, RAW))


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows repeated verbatim."""
    return audit.exact_duplicate_rows(_t(spark, folder, RAW))


def unparseable_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with non-numeric or out-of-range coordinate text."""
    return audit.unparseable_coordinates(_t(spark, folder, RAW))


def approx_distinct_ids_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct ids per country over the raw records."""
    return profile.approx_distinct_by(_t(spark, folder, RAW), ["country"], "id")


# Curation -----------------------------------------------------------------------


def curate_breweries(spark: SparkSession, folder: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Append the latest version of every id not yet curated to a table stored by location; return these rows."""
    target = work_path(spark, "curated")
    return curate.curate_into(_t(spark, folder, RAW), target, at, earlier=_t(spark, folder, CURATED)).rows


def curate_breweries_reference_mode(spark: SparkSession, folder: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Append every raw row of an id not yet curated, repeats and null ids included; return these rows."""
    target = work_path(spark, "curated")
    raw, earlier = _t(spark, folder, RAW), _t(spark, folder, CURATED)
    return curate.curate_into(raw, target, at, reference_mode=True, earlier=earlier).rows


def curate_raw_folder(spark: SparkSession, folder: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Curate a raw folder of mixed and damaged page files; return the rows appended to the curated table."""
    files, earlier = _t(spark, folder, UPLOADS), _t(spark, folder, CURATED)
    target, held = work_path(spark, "curated"), work_path(spark, "invalid-files")
    return curate.curate_page_files(files, target, held, at, earlier=earlier).rows


def replay_monthly_curation(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the curation runs of all months into a new table and read it as its own schema says."""
    target = work_path(spark, "replayed")
    curate.replay_monthly_runs(_t(spark, folder, RAW), target)
    return tables.with_schema(tables.scan_table(spark, target), REPLAYED_SCHEMA)


def monthly_brewery_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Breweries per type and location at every month's end, with those gained and lost."""
    return summary.monthly_summary(_t(spark, folder, RAW))


def refresh_brewery_summary(spark: SparkSession, folder: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Replace the summary table by curated row counts per brewery type, country, state and city."""
    target = work_path(spark, "summary")
    curated = _t(spark, folder, CURATED)
    if not summary.refresh_summary(curated, target, at):
        return summary.brewery_summary(curated, at)
    return tables.scan_table(spark, target)


# Quality ------------------------------------------------------------------------


def check_curated_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the curated table that are missing, wrongly typed or unexpected."""
    return quality.check_schema(_t(spark, folder, CURATED), _t(spark, folder, CONTRACT))


def key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Uniqueness metric of the curated id."""
    u = quality.uniqueness(_t(spark, folder, CURATED), ["id"])
    return u.select(
        F.lit("id").alias("column_name"),
        "non_null_rows",
        "single_keys",
        "metric",
        F.coalesce(F.col("metric") == 1.0, F.lit(False)).alias("passed"),
    )


def column_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Share of non-null values in every curated column."""
    return quality.completeness(_t(spark, folder, CURATED))


def column_type_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Value classes of every text and number column of the curated table."""
    curated = _t(spark, folder, CURATED)
    cols = [f.name for f in curated.schema.fields if isinstance(f.dataType, (T.StringType, T.DoubleType))]
    return quality.type_conformance(curated, cols)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Metric and verdict of every configured constraint on the curated table."""
    rules = quality.load_rules(_t(spark, folder, RULES))
    return quality.run_check_suite(_t(spark, folder, CURATED), rules)


def quality_history(spark: SparkSession, folder: str) -> DataFrame:
    """Metric and verdict of every constraint as each curation run left the table."""
    return quality.suite_history(_t(spark, folder, CURATED), quality.load_rules(_t(spark, folder, RULES)))


def audit_next_increment(spark: SparkSession, folder: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Every constraint on the curated table, on the rows that the next curation run would append, and on both."""
    rules = quality.load_rules(_t(spark, folder, RULES))
    curated, store = _t(spark, folder, CURATED), work_path(spark, "metrics")
    metric_store.save_metrics(curated, f"{folder.rstrip('/')}/{CURATED}.parquet", rules, store)
    raw = keys.without_most_known(_t(spark, folder, RAW), curated, KEY)
    new_rows = stored_once(curate.curate_increment(raw, curated, at), "next-increment")
    return metric_store.audit_increment(new_rows, rules, store)


def business_rule_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Satisfied and violated rows per business-rule predicate."""
    rules = quality.load_rules(_t(spark, folder, RULES))
    thresholds = spark.createDataFrame(
        [(r.rule_name, r.threshold) for r in rules if r.constraint_kind == "satisfies"],
        "rule_name string, threshold double",
    )
    outcomes = quality.rule_outcomes(_t(spark, folder, CURATED), rules)
    metric = F.try_divide(F.col("satisfied").cast("double"), F.col("satisfied") + F.col("violated"))
    return outcomes.join(F.broadcast(thresholds), "rule_name").select(
        "rule_name",
        "satisfied",
        "violated",
        metric.alias("metric"),
        F.coalesce(metric >= F.col("threshold"), F.lit(False)).alias("passed"),
    )


def validate_curated_breweries(spark: SparkSession, folder: str) -> DataFrame:
    """Quality gate: schema check, then every constraint; stores the report and returns one verdict row."""
    rules = tuple(quality.load_rules(_t(spark, folder, RULES)))
    return jobs.validate_table(_t(spark, folder, CURATED), _t(spark, folder, CONTRACT), rules, work_path(spark, "quality-report"))


def quarantine_invalid_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine raw rows breaking a row-level Error rule, curate the others; return the quarantine."""
    held = work_path(spark, "quarantine")
    rules = quality.load_rules(_t(spark, folder, RULES))
    raw, earlier = _t(spark, folder, RAW), _t(spark, folder, CURATED)
    curate.curate_into(raw, work_path(spark, "curated"), DEFAULT_AT, rules=rules, quarantine_path=held, earlier=earlier)
    return spark.read.parquet(held).select("file_name", "landed_at", "id", "reasons")


def malformed_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose id is not lower-case UUID text, the format the directory promises."""
    return quality.malformed_keys(_t(spark, folder, RAW)).select("file_name", "landed_at", "id")


def completeness_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness of the required curated columns per country."""
    return profile.completeness_by(_t(spark, folder, CURATED), ["country"], REQUIRED_COLUMNS)


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Curated ids stored more than once."""
    return audit.duplicate_key_report(_t(spark, folder, CURATED))


def null_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows without an id in the raw and curated layers."""
    return audit.null_key_rows(_t(spark, folder, RAW), RAW).unionByName(
        audit.null_key_rows(_t(spark, folder, CURATED), CURATED)
    )


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Type, non-null and exact distinct counts per curated column."""
    return profile.profile_columns(_t(spark, folder, CURATED))


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct counts and coordinate quartiles per curated column."""
    return profile.approx_column_profile(_t(spark, folder, CURATED))


def partition_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Curated rows per location partition and their share."""
    return profile.partition_row_counts(_t(spark, folder, CURATED), PARTITION_COLUMNS)


def preview_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first curated rows in a repeatable order."""
    return profile.preview(_t(spark, folder, CURATED), n, order_by=["id"])


# Reconciliation -----------------------------------------------------------------


def deleted_from_source(spark: SparkSession, folder: str) -> DataFrame:
    """Curated ids the directory no longer lists."""
    per_id = _t(spark, folder, CURATED).where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("curated_rows")
    )
    return per_id.join(_t(spark, folder, SOURCE).select("id"), "id", "left_anti")


def missed_below_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Source records at or below the mark that were never landed or curated."""
    mark = saved_mark(spark, folder)
    if mark is None:
        return spark.createDataFrame([], "id string, country string, state string, city string")
    below = _t(spark, folder, SOURCE).where(F.col("id") <= F.lit(mark)).select("id", "country", "state", "city")
    below = keys.new_records(below, _t(spark, folder, RAW), ["id"])
    return keys.new_records(below, _t(spark, folder, CURATED), ["id"])


def source_vs_curated_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of new, updated, deleted and unchanged ids between directory and curated table."""
    source = conform_records(_t(spark, folder, SOURCE))
    ids = keys.compare_tables(source, _t(spark, folder, CURATED), "id", RECORD_FIELDS)
    status = (
        F.when(~F.col("in_stored"), F.lit("new"))
        .when(~F.col("in_source"), F.lit("deleted"))
        .when(F.col("same"), F.lit("unchanged"))
        .otherwise(F.lit("updated"))
    )
    counts = ids.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("ids"))
    statuses = spark.createDataFrame([("new",), ("updated",), ("deleted",), ("unchanged",)], "status string")
    return statuses.join(counts, "status", "left").select("status", F.coalesce("ids", F.lit(0)).cast("long").alias("ids"))


def repeated_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Breweries that the directory lists under several ids, with the group they belong to."""
    return listings.repeated_listings(_t(spark, folder, SOURCE))


def nearest_breweries(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other breweries of every brewery in the directory, with their distance."""
    return nearby.nearest_places(_t(spark, folder, SOURCE))


def trace_curated_to_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Every curated row with the raw page file that it came from, if any explains it."""
    return audit.trace_origins(_t(spark, folder, CURATED), _t(spark, folder, RAW))


def repair_curated_from_directory(spark: SparkSession, folder: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Make the curated table equal the directory, archiving the rows that leave it; return the repaired table."""
    target, archive = work_path(spark, "repaired-curated"), work_path(spark, "archive")
    repair.repair_from_directory(_t(spark, folder, SOURCE), target, archive, at, earlier=_t(spark, folder, CURATED))
    return tables.scan_table(spark, target, CURATED_SCHEMA)


def layer_row_counts(
    spark: SparkSession, folder: str, names: tuple[str, ...] = (SOURCE, RAW, CURATED, LANDED)
) -> DataFrame:
    """Row count of every named layer table."""
    parts = [profile.row_count(_t(spark, folder, n)).select(F.lit(n).alias("table_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sql_over_layers(spark: SparkSession, folder: str, sql: str | None = None) -> DataFrame:
    """Query the raw, curated and summary layers by name in SQL.

    The default statement compares, per country, raw rows, distinct raw ids,
    curated rows and summary groups.
    """
    frames = {
        "raw": _t(spark, folder, RAW),
        "curated": _t(spark, folder, CURATED),
        "summary": summary.brewery_summary(_t(spark, folder, CURATED), DEFAULT_AT),
    }
    return layers_sql(spark, sql or LAYERS_BY_COUNTRY_SQL, **frames)


LAYERS_BY_COUNTRY_SQL = """
WITH r AS (SELECT country, count(*) AS raw_rows, count(DISTINCT id) AS raw_ids FROM {raw} GROUP BY country),
     c AS (SELECT country, count(*) AS curated_rows FROM {curated} GROUP BY country),
     s AS (SELECT country, count(*) AS summary_groups FROM {summary} GROUP BY country)
SELECT coalesce(r.country, c.country, s.country) AS country,
       coalesce(raw_rows, 0) AS raw_rows, coalesce(raw_ids, 0) AS raw_ids,
       coalesce(curated_rows, 0) AS curated_rows, coalesce(summary_groups, 0) AS summary_groups
FROM r FULL OUTER JOIN c ON r.country <=> c.country
       FULL OUTER JOIN s ON coalesce(r.country, c.country) <=> s.country
"""


def layers_sql(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Run SQL in which ``{name}`` refers to the given DataFrames."""
    return spark.sql(sql, **frames)
