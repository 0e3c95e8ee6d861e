"""Sketches, components and models checked against brute force on the project's tables."""

import math
import os

import numpy as np

from tessera.plans import models as Q
from tests.oracle import duck


def test_heavy_hitters_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r.cam_id: r.approx_rows for r in Q.approx_hot_cameras(spark, folder).collect()}
    exact = duck(folder, "SELECT cam_id, count(*) AS n FROM tile_arrivals GROUP BY cam_id")
    total = exact.n.sum()
    truth = dict(zip(exact.cam_id, exact.n))
    for cam, n in truth.items():
        if n >= 0.01 * total:
            assert cam in got
    for cam, n in got.items():
        assert truth[cam] >= 0.005 * total
        assert abs(n - truth[cam]) <= 0.001 * total


def test_heavy_hitters_small_partitions(spark):
    # made-up ids: one hot value spread thinly across many partitions
    rows = [("hot",)] * 300 + [(f"c{i}",) for i in range(3000)]
    df = spark.createDataFrame(rows, "cam_id string").repartition(16)
    from tessera.operators.sketches import heavy_hitters
    got = {r.cam_id: r.approx_rows for r in heavy_hitters(df, "cam_id", 0.05).collect()}
    assert got == {"hot": 300}


def test_delay_quantiles_rank_error(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = Q.arrival_delay_quantiles_approx(spark, folder).toPandas().set_index("cam_id")
    delays = duck(folder, """SELECT DISTINCT seq, cam_id,
        (epoch_us(arrived_at) - epoch_us(ts)) / 1e6 AS d FROM tile_arrivals""")
    for cam, grp in delays.groupby("cam_id"):
        values = np.sort(grp.d.to_numpy())
        n = len(values)
        row = got.loc[cam]
        assert row["rows"] == n
        for p, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            want = math.ceil(p * n)
            v = row[col]
            lo = np.searchsorted(values, v, "left") + 1
            hi = np.searchsorted(values, v, "right")
            assert values[0] <= v <= values[-1]
            assert lo - 0.01 * n - 1 <= want <= hi + 0.01 * n + 1


def test_rig_components_match_union_find(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r.cube_id: (r.component, r.size) for r in Q.rig_components(spark, folder).collect()}
    need = duck(folder, """
      WITH latest AS (SELECT * FROM frame_requests
        QUALIFY row_number() OVER (PARTITION BY ts, cube_id ORDER BY seq DESC) = 1)
      SELECT DISTINCT ts, cube_id, unnest(list_filter(cameras, lambda x: x IS NOT NULL)) AS cam_id FROM latest""")
    cubes = set(duck(folder, "SELECT DISTINCT cube_id FROM frame_requests").cube_id)
    fan = need.groupby("cam_id").cube_id.nunique()
    hubs = set(fan[fan > 100].index)
    parent = {c: c for c in cubes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for (_, cam), grp in need.groupby(["ts", "cam_id"]):
        if cam in hubs:
            continue
        members = list(grp.cube_id)
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for c in cubes:
        comps.setdefault(find(c), []).append(c)
    want = {c: (min(m), len(m)) for m in comps.values() for c in m}
    assert got == want


def test_completion_model_beats_cube_rate(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scored = Q.completion_probability_model(spark, folder).toPandas()
    truth = duck(folder, """
      WITH latest AS (SELECT * FROM frame_requests
        QUALIFY row_number() OVER (PARTITION BY ts, cube_id ORDER BY seq DESC) = 1),
      need AS (SELECT DISTINCT ts, cube_id, unnest(list_filter(cameras, lambda x: x IS NOT NULL)) AS cam_id FROM latest),
      ok AS (SELECT DISTINCT ts, cam_id FROM tile_arrivals WHERE arrived_at < ts + INTERVAL 25 MINUTE),
      lab AS (SELECT n.ts, n.cube_id, min(CASE WHEN ok.cam_id IS NULL THEN 0 ELSE 1 END) AS label
              FROM need n LEFT JOIN ok USING (ts, cam_id) GROUP BY n.ts, n.cube_id),
      cut AS (SELECT max(ts) - INTERVAL 48 HOUR AS c FROM (SELECT ts FROM frame_requests UNION ALL SELECT ts FROM tile_arrivals))
      SELECT lab.*, lab.ts < cut.c AS train FROM lab, cut""")
    truth["ts"] = truth.ts.dt.tz_convert("UTC").astype("datetime64[us, UTC]")
    scored["ts"] = scored.ts.dt.tz_localize("UTC").astype("datetime64[us, UTC]") \
        if scored.ts.dt.tz is None else scored.ts.astype("datetime64[us, UTC]")
    train = truth[truth.train]
    test = truth[~truth.train].merge(scored, on=["ts", "cube_id"])
    assert len(test) == (~truth.train).sum()
    overall = train.label.mean()
    rate = train.groupby("cube_id").label.mean()
    base = test.cube_id.map(rate).fillna(overall).clip(1e-6, 1 - 1e-6)
    model = test.p.clip(1e-6, 1 - 1e-6)
    y = test.label

    def loss(p):
        return float(-(y * np.log(p) + (1 - y) * np.log(1 - p)).mean())
    assert loss(model) <= 1.02 * loss(base)


def test_delay_profile_covers_later_deliveries(spark, data_root):
    """Percentiles learnt from the first days hold for about their share of the later ones."""
    from pyspark.sql import functions as F
    from tessera.operators.models import delay_profile
    from tessera.sources.feeds import read_arrivals
    rows = read_arrivals(spark, os.path.join(data_root, "sf0.1"))
    profile = delay_profile(rows.filter("ts < '2024-05-11'"))
    later = (rows.filter("ts >= '2024-05-11'").groupBy("ts", "cam_id")
             .agg(F.min_by("arrived_at", "seq").alias("at"))
             .withColumn("hour_of_day", F.hour("ts")).join(profile, ["cam_id", "hour_of_day"]))
    delay = (F.unix_micros("at") - F.unix_micros("ts")) / 1e6
    share = later.agg(*[F.avg((delay <= F.col(p)).cast("double")) for p in ("p50", "p90", "p99")]).first()
    assert abs(share[0] - 0.5) < 0.05 and abs(share[1] - 0.9) < 0.05 and share[2] > 0.93


def test_delay_profile_has_no_step_in_the_row_count(spark):
    import datetime as dt
    from tessera.operators.models import delay_profile
    start = dt.datetime(2024, 5, 6)

    def p50(rows):
        """One camera: ``rows`` slow deliveries in the first hour, many quick ones in the second."""
        times = [(start + dt.timedelta(seconds=i), 60) for i in range(rows)]
        times += [(start + dt.timedelta(hours=1, seconds=i), 1) for i in range(500)]
        feed = [(i, t, "c", t + dt.timedelta(seconds=d)) for i, (t, d) in enumerate(times)]
        out = delay_profile(spark.createDataFrame(feed, "seq long, ts timestamp, cam_id string, arrived_at timestamp"))
        return out.filter("rows < 500").first().p50
    assert 0 < p50(30) - p50(29) < 2


def test_components_of_a_long_chain(spark):
    from tessera.operators.graph import component_roots
    order = [x for i in range(250) for x in (i, 499 - i)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {(r.node, r.root) for r in component_roots(edges).collect()} == {(i, 0) for i in range(500)}
    assert component_roots(edges.limit(0)).count() == 0


def test_scores_are_read_from_stored_features(spark):
    from tessera.operators.models import completion_probability
    # a request every hour for ten days, whose second camera is late every third time
    hours = spark.range(240).selectExpr("id", "timestamp_seconds(1714953600 + id * 3600) as ts")
    requests = hours.selectExpr("id * 3 as seq", "ts", "'cube' || id % 2 as cube_id", "array('a', 'b') as cameras",
                                "ts as arrived_at")
    arrivals = hours.selectExpr("id * 3 + 1 as seq", "ts", "'a' as cam_id", "ts as arrived_at").union(
        hours.selectExpr("id * 3 + 2", "ts", "'b'", "ts + make_dt_interval(0, if(id % 3 = 0, 1, 0))"))
    scored = completion_probability(requests, arrivals)
    assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()
    rows = scored.collect()
    assert len(rows) == 49 and all(0.5 < r.p < 0.8 for r in rows)
