import os

import pytest

from tessera.operators.reports import outcomes
from tessera.plans.streams import stream_late_corrections
from tests.oracle import assert_same, duck, sql_file


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_corrections_equal_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert_same(stream_late_corrections(spark, folder), duck(folder, sql_file("stream_late_corrections")))
