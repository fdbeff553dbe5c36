"""Hard negatives against a brute-force version.  All rows are made up for the tests."""

import numpy as np

from panelcast.llm import hard_negatives as hn

ROWS = "vec_id long, embedding array<float>, label int, id string, row string, planes string"


def expected(rows, is_anchor, positives, negatives):
    kept = [
        (i, [int(np.floor(256 * float(np.float32(x)))) for x in v], label)
        for i, v, label, *_ in rows
        if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)
    ]
    out = []
    for a, va, la in filter(lambda r: is_anchor(r[0]), kept):
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, la == lab) for i, v, lab in kept if i != a and len(v) == len(va))
        for p, positive, _ in [s for s in scored if s[2]][:positives]:
            hard = [(s, i) for s, i, same in scored if not same and 30 * -p <= 100 * -s <= 90 * -p]
            out += [(a, positive, r, i, -p, -s) for r, (s, i) in enumerate(hard[:negatives], 1)]
    return sorted(out)


def made_up(n, dims, seed=1):
    rng = np.random.default_rng(seed)
    centre = rng.normal(size=(4, dims))
    label = rng.integers(0, 4, n)
    found = centre[rng.integers(0, 4, n)] * 0.2 + rng.normal(size=(n, dims)) * 0.2
    return [(i, [float(x) for x in v], int(lab), "clash", None, None) for i, (v, lab) in enumerate(zip(found, label))]


def test_inner_products_are_exact():
    rng = np.random.default_rng(2)
    for low, high in ((-256, 256), (0, 1), (-1, 0), (-(2**30), 2**30)):
        rows, anchors = rng.integers(low, high, (700, 13)), rng.integers(-300, 300, (150, 13))
        assert (hn.inner_products(hn.bit_planes(rows), anchors) == rows @ anchors.T).all()


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK", 64)
    rows = made_up(300, 11)
    # Odd rows: missing parts, values that aren't finite, another length, equal vectors, a wide range.
    rows += [(300, None, 1, "", "", ""), (301, [None] * 11, 1, "", "", ""), (302, [float("nan")] * 11, 1, "", "", "")]
    rows += [(303, [float("inf")] * 11, 1, "", "", ""), (304, rows[0][1], None, "", "", ""), (None, rows[0][1], 1, "", "", "")]
    rows += [(310 + i, rows[10][1], i % 2, "", "", "") for i in range(12)]
    rows += [(330 + i, [0.5, 0.25 * i], i % 2, "", "", "") for i in range(12)] + [(345, [900.0] * 11, 1, "", "", "")]
    df = spark.createDataFrame(rows, ROWS).repartition(3)
    found = hn.hard_negatives(df, df.where("vec_id % 10 = 0"), positives=3, negatives=4)
    assert sorted(map(tuple, found.collect())) == expected(rows, lambda i: i % 10 == 0, 3, 4)


def test_repeated_anchor_rows_and_empty_tables(spark):
    rows = made_up(60, 8)
    df = spark.createDataFrame(rows + rows[:1], ROWS)
    once = expected(rows + rows[:1], lambda i: i == 0, 5, 10)
    found = hn.hard_negatives(df, df.where("vec_id = 0"))
    assert sorted(map(tuple, found.collect())) == once
    assert once == sorted(once[::2] * 2)
    assert hn.hard_negatives(df.limit(0), df).isEmpty()
    assert hn.hard_negatives(df, df.limit(0)).isEmpty()
