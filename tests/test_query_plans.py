"""Check the physical plan properties that determine query cost at scale."""

import re

import pytest

from tableprep.queries.catalog import QUERIES
from tableprep.sources import scratch
from tests.support import plan_of


@pytest.fixture
def plan(spark, data_root):
    return lambda name: plan_of(QUERIES[name](spark, f"{data_root}/sf0.001"))


@pytest.mark.parametrize(
    "name", ["clean_badges", "conform_text_badges", "placeholder_rows"]
)
def test_cleaning_avoids_shuffles_and_python_udfs(plan, name):
    assert not re.search("Exchange|Python|Arrow", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "quality_by_year",
        "null_profile",
        "column_dependencies",
        "monthly_awards",
        "approx_frequent_values",
    ],
)
def test_multiple_metrics_share_single_scan(plan, name):
    assert plan(name).count("FileScan") == 1


def test_only_subsets_without_a_nearly_unique_column_are_grouped_over_all_rows(plan):
    branches = re.split(r"Expand (?=\[\[)", plan("candidate_keys"))[1:]
    expansion_factors = [branch.split("]]")[0].count("], [") + 1 for branch in branches]
    is_pruned = ["LeftSemi" in branch for branch in branches]
    assert dict(zip(expansion_factors, is_pruned)) == {8: True, 4: True, 3: False}


def test_filters_and_projections_are_pushed_down_to_scan(plan):
    assert "EqualTo(_userid,-1)" in plan("system_user_badges")
    assert "ReadSchema: struct<_id:bigint>" in plan("duplicate_ids")
    assert re.search(
        r"PartitionFilters: \[[^]]*badge_year#\d+ >= 2020", plan("stored_year_scan")
    )


def test_top_n_limits_are_applied_before_shuffle(plan):
    assert "TakeOrderedAndProject" in plan("top_names")
    for name in ("top_badges_per_year", "tag_leaders", "next_badge", "review_sample"):
        assert re.search(r"WindowGroupLimit .*Partial", plan(name))


def test_lines_are_parsed_once_and_without_a_shuffle(plan):
    physical_plan = plan("xml_scan_lines")
    assert (
        physical_plan.count("ArrowEvalPython") == 1 and "Exchange" not in physical_plan
    )
    assert physical_plan.count("regexp_replace") == 1


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(0, 1, 1, 1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file
