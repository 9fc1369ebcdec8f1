"""Nearest places against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from layerflow.operators import nearby


def all_pairs(places: list[tuple]) -> np.ndarray:
    lon, lat = np.radians(np.array([p[1:] for p in places], float)).T
    half = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    km = 2 * 6371 * np.arcsin(np.sqrt(np.minimum(half, 1)))
    km[km < 0.001] = 0
    np.fill_diagonal(km, np.inf)
    return km


def check(spark, places: list[tuple], more: list[tuple] = ()) -> None:
    rows = [(i, str(x), f" {y} ") for i, x, y in places] + list(more)
    found = nearby.nearest_places(spark.createDataFrame(rows, "id string, longitude string, latitude string")).collect()
    km, at = all_pairs(places), {p[0]: n for n, p in enumerate(places)}
    by_id: dict[str, list] = {p[0]: [] for p in places}
    for r in sorted(found, key=lambda r: r["rank"]):
        by_id[r["id"]].append(r)
    for i, got in by_id.items():
        wanted = np.sort(km[at[i]])[: min(5, len(places) - 1)]
        assert [r["rank"] for r in got] == list(range(1, len(wanted) + 1))
        assert len({r["neighbour_id"] for r in got} - {i}) == len(wanted)
        np.testing.assert_allclose([r["distance_km"] for r in got], wanted, rtol=1e-6, atol=1e-6)
        np.testing.assert_allclose([km[at[i], at[r["neighbour_id"]]] for r in got], wanted, rtol=1e-6, atol=1e-6)


def test_cities_villages_poles_and_the_date_line(spark, monkeypatch):
    monkeypatch.setattr(nearby, "STRETCH_ROWS", 150)
    rng = np.random.default_rng(3)
    spots = [*rng.normal((13.4, 52.5), 0.01, (300, 2)), *rng.uniform((-180, -90), (180, 90), (150, 2))]
    spots += [(179.99, 10), (-179.99, 10), (180, 10), (-180, 10), (0, 90), (120, 89.99), (-60, 90), (0, -90), (90, -90)]
    spots += [(2.35, 48.85)] * 40 + [(2.350001, 48.85)] * 3
    places = [(f"p{n:04}", float(x), float(y)) for n, (x, y) in enumerate(spots)]
    check(spark, places, [("bad", "12.5", "north"), ("far", "181", "0"), ("none", None, "1"), (None, "1", "1")])


def test_few_places_have_few_neighbours(spark):
    check(spark, [("a", 0.0, 0.0), ("b", 180.0, 0.0), ("c", 0.0, 0.0)])
    check(spark, [("a", 0.0, 0.0)])
    empty = spark.createDataFrame([], "id string, longitude string, latitude string")
    assert nearby.nearest_places(empty).count() == 0
