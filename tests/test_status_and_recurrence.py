"""Analyses of statuses over time, repeated returns and incomplete records against direct computations."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from shelflife.operators import bands
from shelflife.operators.spells import AS_OF
from shelflife.plans import queries as q

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


@SCALES
def test_mean_cumulative_returns_and_their_variance(spark, data_dir, scale):
    folder = str(data_dir / scale)
    dates = defaultdict(list)
    for r in q.typed_returns(spark, folder).collect():
        if r.product_id is not None and r.return_date and r.return_date <= AS_OF:
            dates[r.product_id].append(r.return_date)
    own = {p: Counter((d - min(found)).days for d in sorted(found)[1:]) for p, found in dates.items()}
    observed = {p: (AS_OF - min(found)).days for p, found in dates.items()}
    repeats, mean, deviation, want = sum(own.values(), Counter()), 0.0, dict.fromkeys(own, 0.0), []
    for age in sorted(repeats):
        at_risk = [p for p, last in observed.items() if last >= age]
        mean += repeats[age] / len(at_risk)
        for p in at_risk:
            deviation[p] += (own[p][age] - repeats[age] / len(at_risk)) / len(at_risk)
        want.append((age, len(at_risk), repeats[age], mean, sum(v * v for v in deviation.values())))
    found = sorted(map(tuple, q.mean_cumulative_returns(spark, folder).collect()))
    np.testing.assert_allclose(np.array(found, float), np.array(want, float), rtol=1e-8, atol=1e-15)


@SCALES
def test_items_are_at_risk_from_their_first_observed_age(spark, data_dir, scale):
    folder = str(data_dir / scale)
    subjects = q.subject_durations(spark, folder).collect()
    standard = {r.aging_days: r for r in q.km_report_standard(spark, folder).collect()}
    survival, last_entry = 1.0, max(r.first_age for r in subjects)
    found = sorted(q.km_report_delayed_entry(spark, folder).collect())
    assert [r.aging_days for r in found] == sorted(standard)
    for r in found:
        at_risk = sum(s.first_age <= r.aging_days and not (s.status and s.last_age < r.aging_days) for s in subjects)
        survival *= 1 - r.n_events / at_risk if r.n_events else 1
        same = standard[r.aging_days]
        assert (r.n_at_risk, r.n_events, r.n_censored) == (at_risk, same.n_events, same.n_censored)
        assert r.survival == pytest.approx(survival)
        assert r.aging_days < last_entry or r.n_at_risk == same.n_at_risk


def test_bridge_limits_match_simulated_paths():
    assert bands.critical_value(1.0) == pytest.approx(1.3581, abs=1e-4)
    steps = np.random.default_rng(7).normal(size=(20_000, 1000)) / np.sqrt(1000)
    walk, at = np.cumsum(steps, axis=1), np.arange(1, 1001) / 1000
    furthest = np.maximum.accumulate(np.abs(walk - at * walk[:, -1:]), axis=1)
    for until in (0.2, 0.5, 0.9):
        outside = np.mean(furthest[:, int(1000 * until) - 1] > bands.critical_value(until))
        assert 0.038 < outside < 0.055  # a walk in steps misses some of the path's peaks


@SCALES
def test_the_band_is_wider_than_the_limits_of_one_age(spark, data_dir, scale):
    folder = str(data_dir / scale)
    report = {r.row_num: r for r in q.km_report_standard(spark, folder).collect()}
    band = sorted(q.km_simultaneous_band(spark, folder).collect())
    used = [k for k, r in report.items() if r.n_events > 0 and r.survival > 0]
    assert [r.row_num for r in band] == [*range(min(used), max(used) + 1)] and len({r.critical_value for r in band}) == 1
    for r in band:
        point = report[r.row_num]
        assert r.band_lower <= point.linear_lower + 1e-12 and point.linear_upper <= r.band_upper + 1e-12
        assert r.band_lower <= r.survival == point.survival <= r.band_upper


def edits(a, b):
    row = [*range(len(b) + 1)]
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


def test_lost_returns_find_their_product(spark):
    draw = random.Random(4)
    codes = ["".join(draw.choice("ABé1") for _ in range(draw.randrange(1, 6))) for _ in range(60)] + ["A", "", "same", "Same "]
    lost = ["".join(draw.choice("ABÉ1") for _ in range(draw.randrange(0, 6))) for _ in range(60)] + [" sAme", "a", None, "far away"]
    returns = spark.createDataFrame([*enumerate(lost)], "return_id long, product_id string")
    found = {r.return_id: tuple(r)[1:] for r in q.matching.match_lost_returns(returns, spark.createDataFrame([(c,) for c in codes], "product_id string")).collect()}
    want = {}
    for i, code in enumerate(lost):
        if code is not None and code not in codes:
            at = defaultdict(set)
            for c in codes:
                at[edits(code.strip().lower(), c.strip().lower())].add(c)
            best = next((d for d in (0, 1) if at[d]), None)
            candidates = at[best] if best is not None else set()
            want[i] = (code, next(iter(candidates)) if len(candidates) == 1 else None, best, len(candidates))
    assert found == want


def test_only_products_that_share_half_a_code_are_compared(spark):
    draw = random.Random(5)
    known = ["".join(draw.choice("abcdefgh") for _ in range(12)) for _ in range(300)]
    lost = [c[:k] + x + c[k + cut:] for c, k, x, cut in zip(known[:40], [*range(12)] * 4, ["", "z", "z"] * 14, [1, 1, 0] * 14)]
    left = q.matching.sharing_half(spark.createDataFrame([(c,) for c in known], "known string"), "known",
                                   spark.createDataFrame([(c,) for c in lost], "lost string"), "lost")
    assert sorted(r.known for r in left.collect()) == sorted(known[:40])


@SCALES
def test_lost_returns_are_those_without_a_product(spark, data_dir, scale):
    folder = str(data_dir / scale)
    orphans = {r[0]: r[1] for r in q.orphan_references(spark, folder).collect()}
    assert q.lost_return_matches(spark, folder).count() == orphans["return_unknown_product"]
