"""Facts stored along a curve, stable trip ids and monthly summaries, on made-up facts."""

import glob
import random
import uuid

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tripmart.operators.facts import COPIES_PER_RUN, stable_trip_ids
from tripmart.plans.summaries import month_summaries, span_answers, store_summaries
from tripmart.session import one_partition_at_a_time, use_utc
from tripmart.sources.curve import write_along_curve
from tripmart.sources.sinks import cluster_by_month, write_clustered, write_month_table


def made_up_facts(spark, n=6000, months=("2024-01", "2024-02"), hot=132):
    """Facts with one pickup zone holding a third of all rows, and some NULL zones."""
    rng = random.Random(9)
    rows = []
    for month in months:
        for i in range(n):
            pickup = hot if rng.random() < 0.33 else rng.choice([None, *range(1, 265)])
            rows.append((pickup, int(rng.triangular(1, 266, 200)), i, rng.randint(100, 9000) / 100, month))
    return spark.createDataFrame(rows, "pickup_location_id int, dropoff_location_id int, vendor_id int, "
                                       "total_amount double, ingestion_month string").repartition(6)


def blocks_of(root, month):
    """``(rows, (lowest, highest) pickup zone, (lowest, highest) dropoff zone)`` of every stored row group."""
    out = []
    for path in glob.glob(f"{root}/ingestion_month={month}/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        for i in range(meta.num_row_groups):
            stats = [meta.row_group(i).column(c).statistics for c in range(2)]
            out.append((meta.row_group(i).num_rows, *[(s.min, s.max) if s.has_min_max else (1, 0) for s in stats]))
    return out


def test_searches_by_either_zone_skip_most_files(spark, tmp_path):
    facts = made_up_facts(spark)
    root = str(tmp_path / "facts")
    write_along_curve(facts, root)
    stored = spark.read.parquet(root)
    assert sorted(map(str, stored.select(*facts.columns).collect())) == sorted(map(str, facts.collect()))
    for month in ("2024-01", "2024-02"):
        rows = stored.where(F.col("ingestion_month") == month).collect()
        blocks = blocks_of(root, month)
        assert max(n for n, *_ in blocks) <= len(rows) / 16
        for side, zone in enumerate(("pickup_location_id", "dropoff_location_id"), 1):
            zones = {r[zone] for r in rows} - {None, 132 if side == 1 else None}
            read = [sum(b[0] for b in blocks if b[side][0] <= z <= b[side][1]) for z in zones]
            assert sum(read) / len(read) <= len(rows) / 2
    january = sorted(glob.glob(f"{root}/ingestion_month=2024-01/*.parquet"))
    write_along_curve(facts.where(F.col("ingestion_month") == "2024-02").limit(50), root)
    assert sorted(glob.glob(f"{root}/ingestion_month=2024-01/*.parquet")) == january
    assert spark.read.parquet(root).where(F.col("ingestion_month") == "2024-02").count() == 50


def test_ids_depend_on_the_trip_alone(spark):
    facts = made_up_facts(spark, 200)
    many = facts.limit(1).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(2 * COPIES_PER_RUN + 5)))).drop("copy")
    ids = {r.trip_id: tuple(r)[1:] for r in stable_trip_ids(facts.unionByName(many)).collect()}
    assert len(ids) == facts.count() + 2 * COPIES_PER_RUN + 5
    assert all(str(uuid.UUID(i)) == i for i in ids)
    fewer = {r.trip_id: tuple(r)[1:] for r in stable_trip_ids(facts.coalesce(1)).collect()}
    assert len(fewer) == facts.count() and fewer.items() <= ids.items()


def test_values_that_look_alike_get_different_ids(spark):
    schema = "a string, b string, c double"
    rows = [(None, "", 1.0), ("", None, 1.0), ("a", "b", None), ("ab", "", None), ("A", "b", None), ("a", "b", float("nan")),
            ("a", "b", float("nan"))]
    first = [r.trip_id for r in stable_trip_ids(spark.createDataFrame(rows, schema)).collect()]
    assert len(set(first)) == len(rows)


def test_spans_are_answered_within_the_stated_error(spark, tmp_path):
    facts = made_up_facts(spark, months=("2023-12", "2024-01", "2024-03"))
    root = str(tmp_path / "summaries")
    store_summaries(facts, root)
    store_summaries(facts.where(F.col("ingestion_month") == "2024-01"), root)
    summaries = spark.read.parquet(root)
    assert max(len(r.totals) + len(r.pairs) for r in summaries.collect()) < 2 ** 20
    answers = span_answers(summaries).collect()
    assert len(answers) == 6
    rows = facts.collect()
    for answer in answers:
        span = [r for r in rows if answer.start_month <= r.ingestion_month <= answer.end_month]
        totals = [r.total_amount for r in span]
        assert answer.trips == len(span)
        for q, p in ((answer.q50, 0.5), (answer.q90, 0.9), (answer.q99, 0.99)):
            assert q in totals
            assert sum(t < q for t in totals) <= (p + 0.01) * len(totals)
            assert sum(t <= q for t in totals) >= (p - 0.01) * len(totals)
        pairs = {(r[0], r[1]) for r in span if r[0] is not None}
        assert abs(answer.zone_pairs - len(pairs)) <= 0.05 * len(pairs)
    assert month_summaries(facts.limit(0)).count() == 0


def test_month_tables_are_written_without_sorting_a_tasks_rows(spark, tmp_path):
    use_utc(spark)
    table = f"months_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {table} (id BIGINT, month STRING) USING parquet PARTITIONED BY (month) "
              f"LOCATION '{tmp_path}/months'")
    insert = f"EXPLAIN INSERT INTO {table} SELECT id, CAST(id % 3 AS STRING) FROM range(100)"
    try:
        assert "Sort" not in spark.sql(insert).first()[0]
        with one_partition_at_a_time(spark):
            assert "Sort" in spark.sql(insert).first()[0]
        assert "Sort" not in spark.sql(insert).first()[0]
    finally:
        spark.sql(f"DROP TABLE {table}")


def test_clustered_files_stay_sorted_however_many_months_a_task_writes(spark, tmp_path):
    use_utc(spark)
    months = [f"{year}-{month:02}" for year in range(2020, 2024) for month in range(1, 13)]
    write_clustered(made_up_facts(spark, n=50, months=months), f"{tmp_path}/facts")
    for path in glob.glob(f"{tmp_path}/facts/*/*.parquet"):
        zones = pq.ParquetFile(path).read(["pickup_location_id", "dropoff_location_id"]).to_pylist()
        zones = [(z["pickup_location_id"] or 0, z["dropoff_location_id"]) for z in zones]  # NULL comes first
        assert zones == sorted(zones)


def test_stored_clocks_are_plain_numbers(spark, tmp_path):
    """The 12-byte form of a clock is slow to write, and a scan cannot skip rows by it."""
    trips = use_utc(spark).sql("SELECT timestamp'2024-01-31 23:59:59.123456' AS pickup, '2024-01' AS ingestion_month")
    root = str(tmp_path / "trips")
    write_month_table(trips, root)
    file, = glob.glob(f"{root}/ingestion_month=2024-01/*.parquet")
    assert pq.ParquetFile(file).schema.column(0).physical_type == "INT64"
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"  # for what the user writes
    assert spark.read.parquet(root).collect() == trips.collect()


def test_rows_are_compared_by_their_keys_alone(spark):
    """A hash of whole rows only spreads them over tasks; in the sort it would be worked out at every comparison."""
    plan = cluster_by_month(made_up_facts(spark, n=5))._jdf.queryExecution().optimizedPlan().toString()
    sort, shuffle = (next(line for line in plan.splitlines() if word in line) for word in ("Sort [", "Repartition"))
    assert "xxhash64" in shuffle and "xxhash64" not in sort
