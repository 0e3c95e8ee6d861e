"""Feeds bucketed by frame time: the completion join without a shuffle."""

import os

from tessera.operators.completion import completion_join
from tessera.sources.buckets import BUCKET_ROWS, bucket_count


def test_buckets_grow_with_the_feed():
    assert [bucket_count(n * BUCKET_ROWS) for n in (0, 1, 8, 9, 1000)] == [8, 8, 8, 16, 1024]
