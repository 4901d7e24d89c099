"""Sweeps over trip times against plain loops, on made-up trips that touch, overlap and last for days."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from tripmart.operators.sweeps import REPEAT_KEYS, near_repeat_trips, peak_trips_in_progress, zone_cab_shortfall

DAY = dt.datetime(2024, 2, 28)
TRIPS = "pickup_location_id int, dropoff_location_id int, pickup_timestamp timestamp, dropoff_timestamp timestamp"


def made_up_trips(seed, n=160):
    """Trips over four days on a coarse clock, so that many begin and end together; some last for days."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        start = DAY + dt.timedelta(minutes=30 * rng.randrange(0, 190))
        length = rng.choice([30, 30, 60, 90, 1440, 4000]) * 60
        end = start + dt.timedelta(seconds=length, microseconds=rng.choice([0, 0, 250000]))
        rows.append((rng.choice([1, 1, 2, None]), rng.choice([1, 2, 3]), start, end))
    return rows + rows[:9]


def open_at(rows, moment):
    return sum(r[2] <= moment < r[3] for r in rows)


@pytest.mark.parametrize("seed", range(3))
def test_peak_equals_counting_at_every_instant(spark, seed):
    rows = made_up_trips(seed)
    expected = {}
    for date in {r[2].date() for r in rows}:
        midnight = dt.datetime.combine(date, dt.time())
        moments = {midnight} | {t for r in rows for t in r[2:] if t.date() == date}
        best = max(moments, key=lambda t: (open_at(rows, t), -t.timestamp()))
        expected[date] = (open_at(rows, best), best)
    got = peak_trips_in_progress(spark.createDataFrame(rows, TRIPS).repartition(5)).collect()
    assert {r.pickup_date: (r.peak_trips, r.peak_at) for r in got} == expected
    assert peak_trips_in_progress(spark.createDataFrame([], TRIPS)).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_cabs_needed_equal_a_played_day(spark, seed):
    rows = made_up_trips(seed)
    events = [(r[0], r[2], 1) for r in rows if r[0]] + [(r[1], r[3], 0) for r in rows]
    expected = {}
    for zone, date in {(z, t.date()) for z, t, _ in events}:
        waiting = needed = 0
        today = sorted((t, pickup) for z, t, pickup in events if z == zone and t.date() == date)
        for _, pickup in today:
            waiting += -1 if pickup else 1
            needed = max(needed, -waiting)
        pickups = sum(pickup for _, pickup in today)
        expected[zone, date] = (pickups, len(today) - pickups, needed)
    got = zone_cab_shortfall(spark.createDataFrame(rows, TRIPS).repartition(5)).collect()
    assert {(r.location_id, r.event_date): tuple(r)[2:] for r in got} == expected


def test_near_repeats_equal_linking_all_pairs(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(300):
        start = DAY + dt.timedelta(days=rng.randrange(3), seconds=rng.choice([-1, 1]) * rng.randrange(700),
                                   microseconds=rng.choice([0, 1]))
        amounts = [rng.choice([None, Decimal("1.50")])] + [Decimal("2.00")] * 7 + [rng.choice([Decimal("9.10"), Decimal("9.20")])]
        rows.append((rng.choice([5, None]), 7, *amounts, start))
    schema = ", ".join(f"{k} {'int' if k.endswith('_id') else 'decimal(10,2)'}" for k in REPEAT_KEYS)
    got = near_repeat_trips(spark.createDataFrame(rows, schema + ", pickup_timestamp timestamp").repartition(6)).collect()
    expected = Counter()
    for key in {r[:-1] for r in rows}:
        chain = []
        for at in [*sorted(r[-1] for r in rows if r[:-1] == key), dt.datetime.max]:
            if chain and at - chain[-1] > dt.timedelta(seconds=60):
                if len(chain) > 1:
                    expected[(*key, chain[0], chain[-1], len(chain), key[-1] * (len(chain) - 1))] += 1
                chain = []
            chain.append(at)
    assert Counter(tuple(r) for r in got) == expected
    assert any(r.first_pickup.date() != r.last_pickup.date() for r in got)
