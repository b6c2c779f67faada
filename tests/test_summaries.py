"""Tests for profiling stored tables."""

from datetime import date

from quaystar.quality.summaries import profile_table
from quaystar.runtime import materialize
from tests.plan_rules import physical_plan
from tests.support import as_text, make_df

SCHEMA = (
    "`unit.count` bigint, day date, note string, weight double, tags map<string,int>"
)
ROWS = [
    (1, date(2024, 1, 5), "a", 0.0, {"x": 1}),
    (1, None, "A", -0.0, {"x": 1}),
    (2, None, None, 0.0, None),
]


def test_profile_counts_rows_nulls_and_distinct_values_for_any_column(spark):
    assert as_text(profile_table(make_df(spark, SCHEMA, ROWS))) == [
        "day|2|3|2|1",
        "note|3|3|1|2",
        "tags|5|3|1|1",
        "unit.count|1|3|0|2",
        "weight|4|3|0|2",
    ]
    empty_profile_df = profile_table(make_df(spark, SCHEMA, []))
    assert (
        as_text(empty_profile_df, "row_count", "null_count", "distinct_count")
        == ["0|0|0"] * 5
    )


def test_profile_does_not_explode_rows_or_cast_numbers_and_dates_to_string(spark):
    materialized_df = materialize(make_df(spark, SCHEMA, ROWS).drop("weight", "tags"))
    plan = physical_plan(profile_table(materialized_df))
    assert "Generate" not in plan and "as string" not in plan
