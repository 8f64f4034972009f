"""The running maximum behind the per-delivery watermark, against a brute-force computation."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from areapanel.operators.lateness import flag_late, running_max_before, utc_day


def test_running_max_matches_brute_force(spark):
    rng = random.Random(7)
    t0 = dt.datetime(2015, 1, 1)
    # Made-up deliveries: arrival times with many ties, event times in any order.
    rows = [(i, t0 + dt.timedelta(minutes=rng.randrange(400)), t0 + dt.timedelta(minutes=rng.randrange(-3000, 400)))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, arrived timestamp, event timestamp")
    got = {r.id: r.m for r in running_max_before(df, "arrived", "event", "m", partitions=5).collect()}
    for i, arrived, _ in rows:
        earlier = [e for _, a, e in rows if a < arrived]
        assert got[i] == (max(earlier) if earlier else None)


def test_carried_maximum_and_late_flag(spark):
    t0 = dt.datetime(2015, 1, 10)
    df = spark.createDataFrame([(1, t0, t0 - dt.timedelta(days=2))], "id long, ingested_at timestamp, published_at timestamp")
    carried = F.lit(t0).cast("timestamp")
    r = flag_late(df, carried_max=carried).first()
    assert r.watermark == t0 - dt.timedelta(days=1) and r.late
    r = flag_late(df).first()
    assert r.watermark is None and not r.late


def test_utc_day_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.sql("SELECT TIMESTAMP '2015-01-01 20:00:00 UTC' AS ts")
        assert str(df.select(utc_day("ts").alias("d")).first().d) == "2015-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_latency_profile_against_exact_counts(spark, mid_dir):
    from tests.oracle import duckdb_rows

    from areapanel.plans.revisions import revision_latency_profile

    got = {r.area_key: r for r in revision_latency_profile(spark, mid_dir).collect()}
    exact = duckdb_rows(mid_dir, """
        WITH d AS (SELECT DISTINCT ON (revision_id) * FROM ipc_revisions),
        h AS (SELECT upper(trim(state)) AS k, (epoch_us(ingested_at) - epoch_us(published_at)) / 3.6e9 AS h FROM d)
        SELECT k, COUNT(*) AS n, avg(CASE WHEN h > 24 THEN 1.0 ELSE 0.0 END) AS late, list(h) AS hs
        FROM h GROUP BY k""")
    assert set(got) == set(exact.k)
    for rec in exact.itertuples():
        g = got[rec.k]
        assert g.n_revisions == rec.n
        assert abs(g.share_over_one_day - rec.late) < 1e-12
        hs = sorted(rec.hs)
        for q, v in ((0.5, g.p50_hours), (0.9, g.p90_hours)):
            lt = sum(x < v for x in hs)
            le = sum(x <= v for x in hs)
            slack = 0.01 * len(hs) + 1
            assert lt - slack <= q * len(hs) <= le + slack
