"""Duration outliers per zone pair against an exact computation on small built facts."""

import datetime as dt

import numpy as np

from tests.rows import raw_frame, raw_row
from tripmart.operators.conform import conform_schema, to_bronze
from tripmart.operators.facts import valid_facts
from tripmart.plans.reports import zone_pair_duration_outliers


def nearest_rank(values, p):
    x = np.sort(values)
    return x[max(int(np.ceil(p * len(x))) - 1, 0)]


def test_outliers_match_exact_fences(spark):
    start = dt.datetime(2024, 1, 10, 8)
    minutes = [30 + (i % 3) for i in range(40)] + [240, 1]
    rows = [raw_row(tpep_pickup_datetime=start + dt.timedelta(hours=i),
                    tpep_dropoff_datetime=start + dt.timedelta(hours=i, minutes=m)) for i, m in enumerate(minutes)]
    rows += [raw_row(PULocationID=None, tpep_dropoff_datetime=start + dt.timedelta(hours=500))]
    facts = valid_facts(to_bronze(conform_schema(raw_frame(spark, rows))))
    got = zone_pair_duration_outliers(facts).collect()
    q1, med, q3 = (nearest_rank(np.array(minutes, float), p) for p in (0.25, 0.5, 0.75))
    lower, upper = q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)
    expect = sorted(m for m in minutes if m < lower or m > upper)
    assert sorted(r.trip_duration_minutes for r in got) == expect == [1, 240]
    assert all(r.pair_median == med and r.lower_fence == lower and r.upper_fence == upper for r in got)
