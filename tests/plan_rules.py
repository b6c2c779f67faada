"""Check physical plans for patterns that do not scale to large inputs."""

import re

from pyspark.sql import DataFrame

FORBIDDEN_PLAN_PATTERNS = {
    "a join of every row with every other": r"CartesianProduct|BroadcastNestedLoopJoin",
    "rows passing through Python": r"EvalPython|InPandas|InArrow",
    "a window over the whole input": r"Window.*\n.*Sort.*\n.*Exchange SinglePartition"
    r"|Window.*\n.*Exchange SinglePartition",
}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_distributed(df: DataFrame) -> None:
    plan = physical_plan(df)
    for description, pattern in FORBIDDEN_PLAN_PATTERNS.items():
        assert not re.search(pattern, plan), f"{description} in\n{plan}"
