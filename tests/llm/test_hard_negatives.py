"""Hard negatives against a plain search over all rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from layerflow.llm import hard_negatives as hn

SCHEMA = "vec_id bigint, embedding array<float>, label int, score int, anchor string"


def made_up_vectors(seed: int = 1, count: int = 240) -> list[tuple]:
    """Clustered vectors with copies, ties and two lengths, and rows that take no part."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, [c + rng.gauss(0, 0.4) for c in centres[i % 4]], rng.randrange(3)) for i in range(count)]
    rows += [(count + i, rows[i][1], (rows[i][2] + 1) % 3) for i in range(0, 40, 4)]
    rows += [(900 + i, [float(i % 3), 1.0], i % 2) for i in range(12)]
    rows += [(950, None, 1), (951, [1.0, None], 1), (952, [math.nan, 1.0], 1), (953, [math.inf, 1.0], 1), (954, [1.0, 1.0], None)]
    rows += [(None, [1.0, 1.0], 1), (960, [], 1), (961, [], 2), rows[3]]
    return [(i, v, label, 7, "x") for i, v, label in rows]


def search(rows, wanted, positives, k, low, high):
    known = [r for r in rows if r[0] is not None and r[2] is not None and r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    whole = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label, *_ in known]
    out = set()
    for i, label, v in whole:
        if not wanted(i):
            continue
        scored = sorted((-sum(map(int.__mul__, v, w)), j, m) for j, m, w in whole if len(w) == len(v))
        for p, j, _ in [s for s in scored if s[2] == label and s[1] != i][:positives]:
            inside = [s for s in scored if s[2] != label and low * -p <= 100 * -s[0] <= high * -p][:k]
            out |= {(i, j, n + 1, s[1], -p, -s[0]) for n, s in enumerate(inside)}
    return sorted(out)


@pytest.mark.parametrize("positives,k,window", [(5, 3, (50, 95)), (2, 40, (0, 100))])
def test_hard_negatives_match_a_plain_search(spark, positives, k, window):
    rows = made_up_vectors()
    vectors = spark.createDataFrame(rows, SCHEMA)
    anchors = vectors.where("vec_id % 6 = 0")
    got = hn.hard_negatives(vectors, anchors, positives=positives, k=k, window=window)
    assert sorted(set(map(tuple, got.collect()))) == search(rows, lambda i: i % 6 == 0, positives, k, *window)


def test_small_blocks_give_the_same_rows(spark, monkeypatch):
    vectors = spark.createDataFrame(made_up_vectors(2), SCHEMA)
    anchors = vectors.where("vec_id % 6 = 0")
    whole = sorted(map(tuple, hn.hard_negatives(vectors, anchors).collect()))
    monkeypatch.setattr(hn, "BLOCK_ROWS", 17)
    assert sorted(map(tuple, hn.hard_negatives(vectors, anchors).collect())) == whole


def test_empty_tables_give_no_rows(spark):
    vectors = spark.createDataFrame(made_up_vectors(), SCHEMA)
    none = vectors.limit(0)
    assert hn.hard_negatives(none, none).count() == 0 and hn.hard_negatives(vectors, none).count() == 0


def test_scores_are_exact_beyond_double_precision():
    big = np.array([[2.0**40 + 1, 3.0]])
    assert hn.whole_scores(big, big)[0][0] == hn.LIMIT
    one = np.array([[2.0**30 + 1, 3.0]])
    assert hn.whole_scores(one, one)[0][0] == (2**30 + 1) ** 2 + 9
