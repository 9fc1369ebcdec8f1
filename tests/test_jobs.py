"""The whole chain on a built directory: publication follows the quality gate."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from layerflow.operators import quality
from layerflow.plans import jobs
from layerflow.records import CURATED_SCHEMA, TEXT_RECORD_SCHEMA
from layerflow.sources import tables
from tests.rows import record

AT = dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc)
RULES = (
    quality.Rule("id_unique", "Error", "unique", "id"),
    quality.Rule("id_complete", "Error", "complete", "id"),
    quality.Rule("name_complete", "Error", "complete", "name"),
    quality.Rule("lat_fractional", "Warning", "data_type", "latitude", "Fractional"),
)


def directory(spark, names):
    rows = [record(id=f"k{i:03d}", name=n, brewery_type="micro", country="US", state="OR", city="Bend") for i, n in enumerate(names)]
    return spark.createDataFrame(rows, TEXT_RECORD_SCHEMA)


def spec(spark, scratch):
    contract = spark.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in CURATED_SCHEMA.fields], "column_name string, data_type string"
    )
    return jobs.PipelineSpec(
        raw=os.path.join(scratch, "raw"),
        state=os.path.join(scratch, "state"),
        curated=os.path.join(scratch, "curated"),
        summary=os.path.join(scratch, "summary"),
        report=os.path.join(scratch, "report"),
        contract=contract,
        rules=RULES,
    )


def test_clean_runs_publish_and_reruns_add_nothing(spark, scratch):
    s = spec(spark, scratch)
    first = jobs.run_pipeline(directory(spark, ["A", "B", "C"]), s, AT).first()
    assert (first["landed"], first["curated"], first["passed"], first["published"]) == (3, 3, True, True)
    again = jobs.run_pipeline(directory(spark, ["A", "B", "C"]), s, AT + dt.timedelta(days=1)).first()
    assert (again["landed"], again["curated"]) == (0, 0)
    report = tables.scan_table(spark, s.report).collect()
    assert {r["constraint_name"]: r["passed"] for r in report}["lat_fractional"] is False
    assert tables.scan_table(spark, s.summary).first()["brewery_count"] == 3


def test_failed_gate_keeps_the_previous_summary(spark, scratch):
    s = spec(spark, scratch)
    jobs.run_pipeline(directory(spark, ["A", "B"]), s, AT)
    before = tables.scan_table(spark, s.summary).collect()
    # A new record without a name breaks an Error constraint.
    grown = directory(spark, ["A", "B", None])
    row = jobs.run_pipeline(grown, s, AT + dt.timedelta(days=1)).first()
    assert (row["landed"], row["curated"], row["passed"], row["published"]) == (1, 1, False, False)
    assert tables.scan_table(spark, s.summary).collect() == before
    forced = jobs.run_pipeline(grown, s, AT + dt.timedelta(days=2), gate=False).first()
    assert forced["published"] and tables.scan_table(spark, s.summary).first()["brewery_count"] == 3


def test_command_line_runs_the_chain_and_reports_the_gate(spark, scratch):
    src = os.path.join(scratch, "source")
    directory(spark, ["A", None]).write.parquet(src)
    contract = os.path.join(scratch, "contract")
    spec(spark, scratch).contract.write.parquet(contract)
    rules = os.path.join(scratch, "rules")
    spark.createDataFrame(
        [(r.rule_name, r.level, r.constraint_kind, r.column_name, r.argument, r.threshold) for r in RULES],
        "rule_name string, level string, constraint_kind string, column_name string, argument string, threshold double",
    ).write.parquet(rules)
    args = [
        "--source", src, "--raw", os.path.join(scratch, "raw"), "--state", os.path.join(scratch, "state"),
        "--curated", os.path.join(scratch, "curated"), "--summary", os.path.join(scratch, "summary"),
        "--report", os.path.join(scratch, "report"), "--contract", contract, "--rules", rules,
    ]
    # The second record has no name, so the Error constraint fails and the exit status is 1.
    assert jobs.main(args) == 1
    assert jobs.main(args + ["--no-gate"]) == 1
    assert tables.scan_table(spark, os.path.join(scratch, "summary")).count() == 1


def test_chain_starts_from_the_pages_of_the_api(spark, scratch):
    s = spec(spark, scratch)
    page = [{"id": f"k{i}", "name": "A", "brewery_type": "micro", "country": "US", "state": "OR", "city": "Bend"} for i in range(3)]
    for number in range(1, 10):
        with open(os.path.join(scratch, f"{number}.json"), "w", encoding="utf-8") as f:
            json.dump(page if number == 1 else [], f)
    pages = jobs.ApiPages(*[f"file://{scratch}/{{page}}.json"] * 2)
    row = jobs.run_pipeline(pages, s, AT).first()
    assert (row["landed"], row["curated"], row["passed"], row["published"]) == (3, 3, True, True)
    # A page that cannot be read fails the run and leaves the mark alone.
    missing = jobs.ApiPages(*[f"file://{scratch}/none-{{page}}.json"] * 2)
    with pytest.raises(Exception, match="none-"):
        jobs.run_pipeline(missing, s, AT + dt.timedelta(days=1))
    assert spark.read.parquet(s.state).count() == 1
