"""The brewery jobs in one application: land, curate, validate, then summarise.

Quality gates publication: the summary is replaced only after the curated
table passes its Error constraints, unless ``gate`` is off, in which case it
is published anyway and the failure is still reported.  Run as a module to
execute the whole chain against table locations given on the command line.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.operators import quality
from layerflow.plans import curate, ingest, summary
from layerflow.records import CURATED_SCHEMA, PARTITION_COLUMNS, RAW_SCHEMA
from layerflow.sources import raw_json, tables


@dataclass(frozen=True)
class PipelineSpec:
    """Locations of every layer and the quality configuration.

    ``state_read`` is where the saved mark is read (``state`` by default);
    ``raw_history`` holds earlier landed records kept outside the JSON
    landing folder, if any.
    """

    raw: str
    state: str
    curated: str
    summary: str
    report: str
    contract: DataFrame
    rules: tuple[quality.Rule, ...]
    state_read: str | None = None
    raw_history: DataFrame | None = None


def validate_table(
    curated: DataFrame, contract: DataFrame, rules: tuple[quality.Rule, ...], report_path: str | None = None
) -> DataFrame:
    """The one-row gate verdict; the per-rule report is stored when a path is given.

    A schema mismatch stops before any constraint is evaluated.
    """
    issues = quality.check_schema(curated, contract).count()
    if issues:
        return quality.quality_verdict(issues, None)
    report = quality.run_check_suite(curated, list(rules))
    if report_path is not None:
        tables.write_snapshot(report, report_path)
        report = tables.scan_table(curated.sparkSession, report_path)
    return quality.quality_verdict(0, report)


def landed_raw(spark: SparkSession, spec: PipelineSpec) -> DataFrame:
    """Every landed record: the page files of the raw folder, whatever their layout, plus the earlier raw history.

    An invalid page file fails the job; ``curate.curate_page_files`` sets such files aside instead.
    """
    landed = raw_json.page_file_records(raw_json.scan_page_files(spark, spec.raw)).select(*RAW_SCHEMA.fieldNames())
    if spec.raw_history is None:
        return landed
    return spec.raw_history.select(*RAW_SCHEMA.fieldNames()).unionByName(landed)


@dataclass(frozen=True)
class ApiPages:
    """Addresses of the directory API, with ``{page}`` and ``{per_page}``: by ascending and by descending key."""

    ascending: str
    descending: str


def run_pipeline(
    source: DataFrame | ApiPages, spec: PipelineSpec, at: dt.datetime | None = None, gate: bool = True
) -> DataFrame:
    """Run the chain and return one row: landed, curated, passed and published.

    ``source`` is the directory as a table, or the addresses of its paged API.
    """
    spark = spec.contract.sparkSession
    at = at or dt.datetime.now(dt.timezone.utc)
    if isinstance(source, ApiPages):
        landing = ingest.ingest_from_api(spark, source.ascending, source.descending, spec.raw, spec.state, at)
    else:
        landing = ingest.ingest_directory(
            source, spec.raw, spec.state_read or spec.state, at=at, save_state_path=spec.state
        )
    curated = curate.curate_into(landed_raw(spark, spec), spec.curated, at, partition_by=PARTITION_COLUMNS)
    table = tables.scan_table(spark, spec.curated, CURATED_SCHEMA)
    verdict = validate_table(table, spec.contract, spec.rules, spec.report).first()
    passed = bool(verdict["passed"])
    published = False
    if passed or not gate:
        published = summary.refresh_summary(table, spec.summary, at)
    return spark.createDataFrame(
        [(landing.landed, curated.appended, passed, published)],
        "landed bigint, curated bigint, passed boolean, published boolean",
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Land, curate, validate and summarise the brewery directory.")
    given = parser.add_mutually_exclusive_group(required=True)
    given.add_argument("--source", help="Parquet table holding the directory")
    given.add_argument(
        "--api", nargs=2, metavar=("ASCENDING", "DESCENDING"),
        help="addresses of the paged API, with {page} and {per_page}, in ascending and descending order of id",
    )
    parser.add_argument("--raw", required=True)
    parser.add_argument("--state", required=True)
    parser.add_argument("--curated", required=True)
    parser.add_argument("--summary", required=True)
    parser.add_argument("--report", required=True)
    parser.add_argument("--contract", required=True, help="Parquet schema contract table")
    parser.add_argument("--rules", required=True, help="Parquet quality rules table")
    parser.add_argument("--no-gate", action="store_true", help="publish the summary even when quality fails")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("layerflow-jobs").getOrCreate()
    spec = PipelineSpec(
        raw=args.raw,
        state=args.state,
        curated=args.curated,
        summary=args.summary,
        report=args.report,
        contract=spark.read.parquet(args.contract),
        rules=tuple(quality.load_rules(spark.read.parquet(args.rules))),
    )
    source = ApiPages(*args.api) if args.api else spark.read.parquet(args.source)
    row = run_pipeline(source, spec, gate=not args.no_gate).first()
    print(row.asDict())
    if not row["passed"]:
        print("quality gate failed", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
