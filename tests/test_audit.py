"""Raw-layer audits on built files: landing runs, lateness and per-file statistics."""

from __future__ import annotations

import datetime as dt

from layerflow.operators import audit
from tests.rows import raw_rows, record

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 9, 1, 2, 0, tzinfo=UTC)


def name(t: dt.datetime) -> str:
    return t.strftime("%Y_%m_%d_%H_%M_%S_%f") + ".json"


def rows_for(t, ids, landed=None):
    return [(name(t), landed or t + dt.timedelta(seconds=1), record(id=i, name="x"), None) for i in ids]


def test_landing_runs_split_on_gaps_and_classify_order(spark):
    data = (
        rows_for(T0, ["a", "b"])
        + rows_for(T0 + dt.timedelta(minutes=5), ["c", "d"])
        + rows_for(T0 + dt.timedelta(minutes=15), ["e"])  # exactly ten minutes later: same run
        + rows_for(T0 + dt.timedelta(hours=1), ["z", "y"])
        + rows_for(T0 + dt.timedelta(hours=1, minutes=1), ["c", "b"])
        + rows_for(T0 + dt.timedelta(hours=3), ["m", "n"])
        + rows_for(T0 + dt.timedelta(hours=3, minutes=2), ["a", "p"])
    )
    runs = {r["started"].replace(tzinfo=UTC) if r["started"].tzinfo is None else r["started"]: r for r in audit.landing_runs(raw_rows(spark, data)).collect()}
    assert len(runs) == 3
    first = next(r for t, r in runs.items() if r["files"] == 3)
    assert (first["records"], first["new_ids"], first["order"]) == (5, 5, "ascending")
    second = next(r for r in runs.values() if r["files"] == 2 and r["records"] == 4 and r["order"] == "descending")
    assert second["new_ids"] == 2
    third = next(r for r in runs.values() if r["order"] == "mixed")
    assert third["new_ids"] == 3


def test_late_files_across_raw_and_new_files(spark):
    raw = raw_rows(
        spark,
        rows_for(T0, ["a"], landed=T0 + dt.timedelta(hours=2))
        + rows_for(T0 + dt.timedelta(minutes=1), ["b"], landed=T0 + dt.timedelta(hours=1, minutes=1)),
    )
    late_name = name(T0 + dt.timedelta(minutes=2))
    # A made-up newly landed body, cut short, that became visible late.
    landed = spark.createDataFrame(
        [(late_name, T0 + dt.timedelta(hours=1, minutes=2, seconds=1), '[{"id": "c"')],
        "file_name string, landed_at timestamp, body string",
    )
    got = {r["file_name"]: (r["delay_seconds"], r["records"]) for r in audit.late_files(raw, landed).collect()}
    assert got == {name(T0): (7200.0, 1), late_name: (3601.0, 0)}


def test_file_audit_counts(spark):
    data = rows_for(T0, ["b", "a", "a"]) + [(name(T0), T0 + dt.timedelta(seconds=1), record(id=None, name="n"), None)]
    row = audit.landed_file_audit(raw_rows(spark, data)).first()
    assert (row["records"], row["ids"], row["null_ids"], row["min_id"], row["max_id"], row["late"]) == (4, 2, 1, "a", "b", False)


def test_history_starts_a_version_at_each_change_and_return(spark):
    days = [T0 + dt.timedelta(days=d) for d in range(5)]
    names = ["Old", "Old", "New", "Old", None]
    data = [(name(t), t, record(id="a", name=n), None) for t, n in zip(days, names, strict=True)]
    # The same landing time again under a smaller file name does not count, nor does a row without an id.
    data += [("2000.json", days[1], record(id="a", name="Other"), None), (name(T0), T0, record(name="x"), None)]
    versions = audit.version_history(raw_rows(spark, data)).orderBy("version").collect()
    assert [(r["version"], r["name"]) for r in versions] == [(1, "Old"), (2, "New"), (3, "Old"), (4, None)]
    assert [r["valid_to"] for r in versions] == [r["valid_from"] for r in versions[1:]] + [None]
