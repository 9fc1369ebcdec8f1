"""Approximate profiles against exact answers computed from the same tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from layerflow.plans import queries


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_distinct_ids_by_country_within_bounds(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    approx = {r["country"]: r["approx_ids"] for r in queries.approx_distinct_ids_by_country(spark, folder).collect()}
    raw = queries._t(spark, folder, queries.RAW)
    exact = {r["country"]: r["n"] for r in raw.groupBy("country").agg(F.count_distinct("id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for country, n in exact.items():
        if n < 100:
            assert approx[country] == n, country
        else:
            assert abs(approx[country] - n) <= 0.05 * n, country


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_column_profile_within_bounds(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    curated = queries._t(spark, folder, queries.CURATED)
    rows = {r["column_name"]: r for r in queries.approx_column_profile(spark, folder).collect()}
    assert list(rows) == curated.columns
    total = curated.count()
    for c in curated.columns:
        exact = curated.agg(F.count_distinct(c)).first()[0]
        assert abs(rows[c]["approx_distinct"] - exact) <= max(0.05 * exact, 0), c
    for c in ("longitude", "latitude"):
        values = sorted(r[0] for r in curated.where(F.col(c).isNotNull()).select(c).collect())
        for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            got = rows[c][name]
            exact_rank = q * len(values)
            lo = sum(1 for v in values if v < got)
            hi = sum(1 for v in values if v <= got)
            assert lo - 0.01 * total <= exact_rank <= hi + 0.01 * total, (c, name)
    assert rows["city"]["q1"] is None
