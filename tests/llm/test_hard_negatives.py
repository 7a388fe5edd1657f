"""Hard negatives against a search of all rows.  The vectors are made up for the test."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from closingbell.llm.hard_negatives import LEAF_ROWS, hard_negatives, tiles

ROWS = "vec_id long, embedding array<float>, label int, id string, score int"


def expected(rows):
    whole = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label in rows if None not in (i, v, label) and v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for anchor in (i for i in whole if i % 50 == 0):
        own, query = whole[anchor]
        scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, (_, v) in whole.items() if i != anchor and len(v) == len(query))
        for score, positive in [x for x in scores if whole[x[1]][0] == own][:5]:
            fit = [x for x in scores if whole[x[1]][0] != own and 50 * -score <= 100 * -x[0] <= 95 * -score]
            out |= {(anchor, positive, k + 1, i, -score, -s) for k, (s, i) in enumerate(fit[:3])}
    return out


def test_negatives_equal_a_search_of_all_rows(spark):
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(12, 8)) / 4
    rows = [(k, [float(x) for x in centres[k % 12] + draw.normal(size=8) / 8], int(draw.integers(4))) for k in range(1500)]
    rows += [(1500 + k, rows[50][1], k % 3) for k in range(400)]  # many equal vectors
    rows += [(2000, None, 1), (2050, [], 1), (2100, [None] * 8, 1), (2150, [float("nan")] * 8, 1), (2200, rows[1][1], None), (None, rows[1][1], 1), (2250, [0.0] * 8, 1), (2300, [0.5, 0.25], 1), (2301, [0.5, 0.25], 1), (2302, [0.375, 0.25], 2), (2350, rows[3][1], 9)]
    frame = spark.createDataFrame([(*row, "clash", 1) for row in rows], ROWS).repartition(3)
    got = [tuple(r) for r in hard_negatives(frame, F.col("vec_id") % 50 == 0).collect()]
    want = expected(rows)
    assert len(got) == len(want) > 300 and set(got) == want


def test_no_rows(spark):
    assert hard_negatives(spark.createDataFrame([], ROWS), F.col("vec_id") % 50 == 0).count() == 0


def test_leaves_hold_every_row_once():
    vectors = np.random.default_rng(1).normal(size=(3001, 5))
    leaves = list(tiles(vectors))
    assert sorted(np.concatenate(leaves)) == list(range(3001)) and max(map(len, leaves)) <= LEAF_ROWS and len(leaves) < 80
