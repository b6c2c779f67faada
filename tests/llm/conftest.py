import re

import pytest
from pyspark.sql import DataFrameWriter

from quaystar.llm.corpus import BROADCAST_BYTES_SETTING
from tests.conftest import LARGE_SCALE
from tests.plan_rules import FORBIDDEN_PLAN_PATTERNS, physical_plan

SETTINGS = LARGE_SCALE | {BROADCAST_BYTES_SETTING: "0"}
FORBIDDEN_PLAN_REGEX = "|".join(
    pattern
    for violation, pattern in FORBIDDEN_PLAN_PATTERNS.items()
    if "Python" not in violation
)


@pytest.fixture
def spread_out(spark, monkeypatch):
    """Force the large-scale code paths, and check and record the plan of each Parquet write."""
    original_write = DataFrameWriter.parquet
    plans = []

    def check_plan_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        assert not re.search(FORBIDDEN_PLAN_REGEX, plans[-1]), plans[-1]
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    yield plans
    for name in SETTINGS:
        spark.conf.unset(name)
