"""Landed text feed queries against DuckDB SQL on the project's tables."""

import os

import pytest

from tessera.plans import text as Q

CASES = [
    ("parse_request_lines", Q.parse_request_lines),
    ("parse_arrival_lines", Q.parse_arrival_lines),
    ("rejected_lines", Q.rejected_lines),
    ("feed_validation_summary", Q.feed_validation_summary),
    ("landed_file_inventory", Q.landed_file_inventory),
    ("landed_text_compaction", Q.landed_text_compaction),
    ("landed_text_archive", Q.landed_text_archive),
    ("text_completion_job", Q.text_completion_job),
    ("text_deadline_report_job", Q.text_deadline_report_job),
]


def test_raw_landed_files_give_the_same_completions(spark, data_root, tmp_path):
    import pyarrow.parquet as pq
    folder = os.path.join(data_root, "odd")
    for table, sub in [("request_lines", "requests"), ("arrival_lines", "arrivals")]:
        data = pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pandas()
        for path, lines in data.groupby("path"):
            dest = tmp_path / sub / path
            dest.parent.mkdir(parents=True, exist_ok=True)
            text = "\n".join(lines.sort_values("line_no").line) + "\n"
            dest.write_bytes(text.encode("utf-8"))
            landed = lines.landed_at.iloc[0].timestamp()
            os.utime(dest, (landed, landed))
    got = Q.run_text_completion_job(spark, str(tmp_path / "requests"), str(tmp_path / "arrivals"),
                                    output=str(tmp_path / "out"), source="text")
    want = Q.text_completion_job(spark, folder)
    cols = ["ts", "cube_id", "cameras", "required", "last_cam"]
    assert sorted(map(tuple, got.select(*cols).collect())) == \
        sorted(map(tuple, want.select(*cols).collect()))
