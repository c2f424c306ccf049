"""The two reports on worked examples: expected numbers, not another computation."""

from __future__ import annotations

import pytest

from shelflife.plans import reports as rp

SUBJECTS = "product_id string, status string, first_age int, last_age int"

#: Age bin, at risk, sold, unsold, survival, variance, upper and lower log-log limits, textbook variance.
LIFE_TABLE = [
    (0, 336, 46, 0, 0.863095, 9.037221479e-07, 0.8646945177, 0.8614781266, 3.516721669e-04),
    (15, 290, 18, 0, 0.8095235564, 1.278778327e-06, 0.8113103994, 0.8077218704, 4.589137242e-04),
    (30, 272, 6, 56, 0.7896173722, 1.474207947e-06, 0.7914892629, 0.7877310214, 5.010412847e-04),
    (45, 210, 6, 52, 0.7638687393, 1.941733989e-06, 0.7659472869, 0.761774736, 5.757909502e-04),
    (60, 152, 9, 55, 0.708649432, 4.014560979e-06, 0.7114219921, 0.7058560672, 8.098601770e-04),
    (75, 88, 0, 46, 0.708649432, 4.014560979e-06, 0.7114219921, 0.7058560672, 8.098601770e-04),
    (90, 42, 6, 16, 0.5835933581, 5.498589869e-05, 0.5920220971, 0.5750590095, 2.695771341e-03),
    (106, 20, 6, 4, 0.3890624333, 0.0001831063596, 0.3993718014, 0.378736856, 5.402833509e-03),
    (120, 10, 9, 1, 0.02047713399, 5.396381352e-06, 0.02057052623, 0.02038405708, 8.094418679e-04),
]


def subjects(spark, exits):
    rows = [(status, age) for age, sold, unsold in exits for status, n in (("sold", sold), ("inshelf", unsold)) for _ in range(n)]
    return spark.createDataFrame([(f"p{i}", status, 0, age) for i, (status, age) in enumerate(rows)], SUBJECTS)


def test_life_table_of_336_subjects(spark):
    people = subjects(spark, [(lo + 5, sold, unsold) for lo, _, sold, unsold, *_ in LIFE_TABLE])
    got = rp.life_table_report(people).collect()
    standard = rp.life_table_report(people, method="standard").collect()
    assert [(r.n_at_risk, r.n_events, r.n_censored) for r in got] == [row[1:4] for row in LIFE_TABLE]
    for row, textbook, want in zip(got, standard, LIFE_TABLE, strict=True):
        assert (row.survival, row.survival_var, row.loglog_upper, row.loglog_lower) == pytest.approx(want[4:8], rel=1e-9)
        assert textbook.survival_var == pytest.approx(want[8], rel=1e-6)


def test_daily_curve_of_eight_subjects(spark):
    people = subjects(spark, [(0, 1, 0), (2, 2, 1), (3, 0, 1), (4, 1, 1), (5, 1, 0)])
    want = [
        (0, 8, 1, 0, 1.0, 0.017857, 0.125, 0.015625, 0.882497),
        (1, 7, 0, 0, 1.0, 0.017857, 0.125, 0.015625, 0.882497),
        (2, 7, 2, 1, 0.714286, 0.038265, 0.410714, 0.049639, 0.663176),
        (3, 4, 0, 1, 0.714286, 0.038265, 0.410714, 0.049639, 0.663176),
        (4, 3, 1, 1, 0.476190, 0.054800, 0.744048, 0.160750, 0.475187),
        (5, 1, 1, 0, 0.0, 0.0, 1.744048, 0.160750, 0.174811),
    ]
    got = rp.km_report(people).collect()
    assert [(r.aging_days, r.n_at_risk, r.n_events, r.n_censored) for r in got] == [row[:4] for row in want]
    for r, row in zip(got, want, strict=True):
        assert (r.survival, r.survival_var, r.cum_hazard, r.hazard_var, r.hazard_survival) == pytest.approx(row[4:], abs=1e-6)
    standard = [r.survival for r in rp.km_report(people, method="standard").collect()]
    assert standard == pytest.approx([0.875, 0.875, 0.625, 0.625, 0.416667, 0.0], abs=1e-6)
