"""Archives of landed text on lines that the test builds."""

import datetime as dt
import gzip
import hashlib
from pathlib import Path

from tessera.session import scratch_dir
from tessera.sources.archive import archive_landed, list_archives
from tessera.sources.feeds import LINE_SCHEMA

T0 = dt.datetime(2024, 5, 6, 12)


def test_archives_keep_every_line_and_are_written_once(spark):
    # made-up lines: a byte-order mark first, a carriage return, a blank and a repeated line
    texts = ["﻿2024-05-0612:00:00,cam1", "2024-05-0612:00:00,cam1\r", "", "2024-05-0612:00:00,é", "2024-05-0612:00:00,é"]
    first = [("b.csv", i, line, T0) for i, line in enumerate(texts, 1)] + [("a.csv", 1, "x", T0 + dt.timedelta(minutes=1))]
    later = [("c.csv", 1, "2024-05-0613:00:00,cam2", T0 + dt.timedelta(hours=1))]
    none, archive = spark.createDataFrame([], LINE_SCHEMA), scratch_dir(spark, "archive")
    archive_landed(none, spark.createDataFrame(first[::-1], LINE_SCHEMA), archive)
    files = {path: path.read_bytes() for path in Path(archive.removeprefix("file:")).rglob("*.gz")}
    archive_landed(none, spark.createDataFrame(first + later, LINE_SCHEMA), archive)

    content = "".join(line + "\n" for line in [*texts, "x"]).encode()
    assert [gzip.decompress(data) for data in files.values()] == [content]
    assert all(path.read_bytes() == data for path, data in files.items())
    rows = {(r.feed, r.hour): (r.lines, r.valid, r.sha256) for r in list_archives(spark, archive).collect()}
    assert rows == {
        ("arrival", T0): (6, 3, hashlib.sha256(content).hexdigest()),
        ("arrival", T0 + dt.timedelta(hours=1)): (1, 1, hashlib.sha256(later[0][2].encode() + b"\n").hexdigest())}
