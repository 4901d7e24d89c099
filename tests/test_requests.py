"""Request validation against a plain Python reading of the same made-up requests."""

import datetime as dt
import json
import random
import re

import pytest

from tripmart.operators.requests import validate_run_requests

MODES = {"replace_months", "overwrite", "append", "ignore", "errorifexists"}

# Made-up request bodies for the test.
BODIES = [
    None, "", "   ", "null", "{}", "[1, 2]", '{"start_date": "2024-05", "end_date": ',
    '{"start_date": "2024-01", "end_date": "2024-03", "write_mode": "overwrite"}',
    '{"start_date": "2024-1", "end_date": "2024-03"}', '{"start_date": "2024-13"}',
    '{"start_date": "2024-04", "end_date": "2024-02"}', '{"write_mode": "Overwrite"}',
    '{"write_mode": ""}', '{"end_date": "2023-12"}', '{"start_date": 202401}',
    '{"start_date": " 2024-01"}', '{"start_date": "2024-02", "note": "xxxxxxxxxxxxxxxxxxxxxxxx"}',
    '{"start_date": "2024-02", "end_date": "2024-02", "write_mode": "errorifexists"}',
    '{"start_date": null}',
]


def expected(body, received):
    try:
        obj = json.loads(body) if body is not None else {}
    except ValueError:
        obj = {}
    if not isinstance(obj, dict):
        obj = {}
    y, m = received.year, received.month - 3
    if m <= 0:
        y, m = y - 1, m + 12
    default = f"{y:04d}-{m:02d}"

    def field(key, fallback):
        if key not in obj:
            return fallback, True
        v = obj[key]
        return (v, True) if isinstance(v, str) else (json.dumps(v), False)

    start, s_ok = field("start_date", default)
    end, e_ok = field("end_date", default)
    mode, _ = field("write_mode", "replace_months")
    good = re.compile(r"^[0-9]{4}-(0[1-9]|1[0-2])$")
    if not (s_ok and good.match(start)):
        reason = "bad_start"
    elif not (e_ok and good.match(end)):
        reason = "bad_end"
    elif start > end:
        reason = "reversed"
    elif mode not in MODES:
        reason = "bad_mode"
    else:
        reason = None
    months = None
    if reason is None:
        months = (int(end[:4]) * 12 + int(end[5:])) - (int(start[:4]) * 12 + int(start[5:])) + 1
    return start, end, mode, months, reason is None, reason


def test_requests_match_python_reading(spark):
    received = [dt.datetime(2024, 1 + i % 12, 5, 12, 30) for i in range(len(BODIES))]
    rows = [(i, received[i], "manual", b) for i, b in enumerate(BODIES)]
    df = spark.createDataFrame(rows, "request_id bigint, received_at timestamp, source string, body string")
    got = {r.request_id: tuple(r)[1:] for r in validate_run_requests(df).collect()}
    for i, b in enumerate(BODIES):
        assert got[i] == expected(b, received[i]), (b, got[i])


def test_text_after_a_request_body_and_trailing_newlines_are_refused(spark):

    from tripmart.functions.months import check_month
    bodies = ['{"start_date":"2023-01","end_date":"2023-01"} junk', '{"start_date":"2023-01"}] [{}',
              '{"start_date":"2023-01"}, {}', '{"start_date":"2023-01"}} {']
    rows = [(i, dt.datetime(2024, 6, 1), b) for i, b in enumerate(bodies)]
    frame = spark.createDataFrame(rows, "request_id long, received_at timestamp, body string")
    assert {r.start_month for r in validate_run_requests(frame).collect()} == {"2024-03"}
    newline = spark.createDataFrame([(9, rows[0][1], '{"start_date":"2023-01\\n"}')], frame.schema)
    assert validate_run_requests(newline).first().reason == "bad_start"
    with pytest.raises(ValueError):
        check_month("2024-01\n")


def test_retries_match_a_plain_loop_across_ranges(spark):
    """Made-up requests whose chains of retries are longer than one stored range."""
    from tripmart.operators.requests import request_retries

    rng = random.Random(2)
    at, rows = dt.datetime(2024, 3, 1), []
    for i in range(400):
        at += dt.timedelta(seconds=rng.choice([0, 1, 59, 60, 61]) if rng.random() < 0.4 else 7)
        rows.append((1000 - i, at, "{}" if 60 < i < 250 else rng.choice([None, "", "{}", "{} ", "x"])))
    expected, run, before = [], None, None
    for row in sorted(rows, key=lambda r: (r[1], r[0])):
        if before and row[2] == before[2] and row[1] - before[1] <= dt.timedelta(seconds=60):
            expected.append((row[0], row[1], before[0], run))
        else:
            run = row[0]
        before = row
    requests = spark.createDataFrame(rows, "request_id long, received_at timestamp, body string").repartition(7)
    assert sorted(tuple(r) for r in request_retries(requests).collect()) == sorted(expected)
    assert request_retries(requests.limit(0)).count() == 0


def test_retry_report_matches_sql(spark, sf001):
    from tests.compare import assert_same_rows
    from tripmart.plans.checks import run_request_retry_report
    from tripmart.sqltext import sql_file

    assert_same_rows(run_request_retry_report(spark, sf001), sql_file("operators/request_retries.sql"), sf001)
