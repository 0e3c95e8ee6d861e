"""Plan checks: batch queries stay JVM-side and never pair rows without a key."""

import os

import pytest

from tessera.plans import analytics, completion, text

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas", "MapInPandas"]

QUERIES = [getattr(m, n) for m, names in [
    (completion, ["completion_join", "deadline_completion", "request_status",
                  "unmatched_requests", "missing_cameras", "orphan_arrivals", "waiting_lists",
                  "cube_filter", "render_outcomes", "frame_cogroup", "fully_complete_frames"]),
    (text, ["parse_request_lines", "parse_arrival_lines", "rejected_lines",
            "landed_file_inventory"]),
    (analytics, ["late_rows", "duplicate_arrivals", "replayed_rows", "resent_requests",
                 "id_variant_suspects", "hot_frames", "frame_completeness",
                 "hourly_completion_rate", "cube_completion_rate", "camera_reliability",
                 "top_missing_cameras", "completion_latency", "request_arrival_order",
                 "deadline_sensitivity", "camera_fanout", "shared_camera_frames",
                 "camera_outage_runs", "cube_capture_sessions", "late_reconciliation"]),
] for n in names]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_is_jvm_side(spark, data_root, query):
    plan = query(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution() \
        .executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan


def test_scan_prunes_columns(spark, data_root):
    df = completion.completion_join(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<seq:bigint,ts:timestamp,cam_id:string>" in plan \
        or "struct<seq:bigint,ts:timestamp,cam_id:string>" in plan
