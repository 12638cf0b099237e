import pytest
from pyspark.sql import functions as F

from tableprep import Field, Rule, TableSpec
from tableprep.badges import BADGES, spec
from tableprep.functions.predicates import above
from tableprep.operators import checks, discovery, keys, profiling, suggestions
from tableprep.plans.profile import profile, profile_xml, summarize
from tableprep.sources.xml import XmlDump
from tests.support import (
    TEXT_SCHEMA,
    parse_timestamp,
    award,
    to_multiset,
    raw,
    collect_rows,
    table,
    write_files,
)

# Synthetic dump with an example of each data quality issue.
DUMP = """<?xml version="1.0" encoding="utf-8"?>
<badges>
  <row Id="1" UserId="10" Name="Teacher" Date="2008-09-15T08:55:03.923" Class="3" TagBased="False" />
  <row Id="2" UserId="11" Name=" Teacher " Date="2008-12-31T23:59:59.999" Class="3" TagBased="False" />
  <row Id="2" UserId="12" Name="python" Date="2009-01-01T00:00:00.000" Class="1" TagBased="True" />
  <row Id="4" UserId="-1" Name="Caretaker" Date="2017-06-01T12:00:00.000" Class="2" TagBased="False" />
  <row Id="5" UserId="0" Name="N/A" Date="2017-06-02T12:00:00.000" Class="4" TagBased="False" />
  <row Id="6" UserId="13" Name="" Date="2020-02-29T01:02:03.004" Class="3" TagBased="False" />
  <row Id="7" UserId="14" Name="   " Class="3" TagBased="True" />
  <row Name="Q&amp;A" Date="2020-03-01T00:00:00.000" Class="0" TagBased="False" />
  <row UserId="15" Date="2020-03-02T00:00:00.000" TagBased="maybe" />
</badges>
"""


def test_xml_profile_includes_all_sections(spark, tmp_path):
    source = write_files(tmp_path / "dump", {"a.xml": DUMP, "cut.xml": DUMP[:-11]})
    report = profile_xml(
        spark, XmlDump(source), BADGES, report_to=str(tmp_path / "report")
    )

    assert {section_dir.name for section_dir in (tmp_path / "report").iterdir()} == set(
        report
    )
    assert collect_rows(report["summary"]) == [(9, 9, 2, 2, 1, 1, 1, 2)]
    counts = {(section, item): n for section, item, n in collect_rows(report["counts"])}
    assert counts["nulls", "Id"] == counts["checks", "empty_names"] == 2
    assert counts["checks", "placeholder_names"] == 3
    assert (
        counts["class", "3"],
        counts["class", "null"],
        counts["tag_based", "true"],
    ) == (4, 1, 2)
    assert ("_id", 2, 22.2222) in collect_rows(report["nulls"])
    assert ("_tagbased", "boolean", "string", 1) in collect_rows(report["types"])
    assert collect_rows(report["ranges"]) == [
        (
            parse_timestamp("2008-09-15 08:55:03.923"),
            parse_timestamp("2020-03-02"),
            -1,
            15,
        )
    ]
    assert collect_rows(report["duplicate_ids"]) == [(1, 2, 2), (2, None, 2)]
    assert collect_rows(report["invalid_classes"]) == [(1, 5, 4), (2, None, 0)]
    assert collect_rows(report["negative_user_ids"]) == [(1, 4, -1, "Caretaker")]
    assert report["preview"].count() == report["top_names"].count() == 9
    assert [
        file.rsplit("/")[-1] for (file,) in collect_rows(report["rejects"], "file")
    ] == ["cut.xml"]


def test_profile_handles_dates_after_year_9999(spark):
    df = table(
        spark, [("1", "1", "a", "9999-12-31T23:00:00-02:00", "1", "no")], TEXT_SCHEMA
    )
    report = profile(df, BADGES)
    assert collect_rows(report["ranges"].select(F.year("max_date"))) == [(10_000,)]
    assert report["preview"].count() == 1


def test_profile_supports_custom_table_spec(spark):
    key = Field("Id", "id", "bigint")
    title = Field("Title", "title", "string")
    posted = Field("Posted", "posted", "timestamp")
    score = Field("Score", "score", "int")
    max_score_rule = Rule("too_high", score.raw, above(100))
    posts_spec = TableSpec(
        (key, title, posted, score),
        key,
        title,
        posted,
        "year",
        (max_score_rule,),
        (max_score_rule,),
    )
    df = table(
        spark,
        [("1", "a", "2020-01-01", "101", None), ("1", "a", "x", "9", "extra")],
        "_id string, _title string, _posted string, _score string, _other string",
    )
    report = profile(df, posts_spec)
    assert report["summary"].columns[1:] == [
        "unique_titles",
        "duplicate_ids",
        "too_high_rows",
    ]
    assert (
        collect_rows(report["summary"])
        == collect_rows(summarize(df, posts_spec))
        == [(2, 1, 1, 1)]
    )
    assert {("_other", 1, 50.0), ("_posted", 1, 50.0)} < set(
        collect_rows(report["nulls"])
    )


def test_nulls_violate_only_null_rules_and_other_rules_can_overlap(spark):
    raw_df = raw(spark, [(None,) * 6, award(name="  "), award(name="none\t", user=0)])
    assert [
        reasons
        for (reasons,) in collect_rows(
            raw_df.select(checks.violation_reasons(BADGES.rules))
        )
    ] == [
        "null_date,null_user,null_name",
        "empty_name,padded_name,placeholder_name",
        "",
    ]


def test_value_counts_are_complete_and_sorted_with_deterministic_tie_breaking(spark):
    df = table(spark, [(v,) for v in [*range(30, 0, -1), None, 7]], "v int")
    assert collect_rows(profiling.value_counts(df, "v")) == [
        (None, 1),
        *[(v, 2 if v == 7 else 1) for v in range(1, 31)],
    ]
    assert collect_rows(profiling.top_values(df, "v", 3)) == [
        (1, 7, 2),
        (2, None, 1),
        (3, 1, 1),
    ]
    assert collect_rows(profiling.cardinality(df, "v")) == [(31,)]
    assert profiling.preview(df, 4).count() == 4


@pytest.mark.parametrize(
    ("part", "whole", "pct"),
    [(1, 3200, 0.0313), (2, 3, 66.6667), (0, 0, 0), (10**13, 10**13, 100)],
)
def test_percentages_round_half_up(spark, part, whole, pct):
    pct_col = profiling.percentage(F.lit(part), F.lit(whole))
    assert collect_rows(spark.range(1).select(pct_col)) == [(pct,)]


def test_operators_handle_dotted_and_colliding_column_names(spark):
    df = table(spark, [(1, "a", 2), (1, "b", None)], "n int, `a.b` string, place int")
    assert profiling.top_values(df, "n").columns == ["place", "n", "n_"]
    assert profiling.preview(df, order_by=["a.b"]).columns[0] == "place_"
    assert collect_rows(keys.find_duplicate_keys(df, "n")) == [(1, 2)]
    assert collect_rows(keys.find_key_conflicts(df, "n")) == [(1, 2, 2, "a.b,place")]
    assert collect_rows(profiling.null_counts(df)) == [(0, 0, 1)]
    assert to_multiset(profiling.null_patterns(df)) == to_multiset(
        [("", 1, 50.0), ("place", 1, 50.0)]
    )
    assert discovery.profile_text(df.select("n")).count() == 0


def test_profile_text_distinguishes_long_strings_by_last_character(spark):
    texts = ["x" * 5000 + suffix for suffix in ("a", "A", "b", "a")]
    df = table(spark, [(text,) for text in texts], "t string")
    assert collect_rows(
        discovery.profile_text(df), "distinct_raw", "distinct_clean"
    ) == [(3, 2)]


def test_suggested_checks_ignore_outliers_and_detect_quality_regressions(spark):
    valid_rows = [
        award(n, n % 50, f"n{n % 40}", f"{2015 + n % 6}-03-01", 1 + n % 3)
        for n in range(1000)
    ]
    baseline_df = raw(spark, [*valid_rows, award(1000, None, "n1", "1900-01-01", 9)])
    suggested_checks = suggestions.suggest_checks(baseline_df)
    expectations = {
        suggestion.name: suggestion.expectation for suggestion in suggested_checks
    }
    assert expectations["allowed_values:_class"] == "is one of 1, 2, 3"
    assert expectations["range:_date"] == "is in the years 2015 to 2022"
    assert "key:_id" in expectations and "key:_userid" not in expectations

    new_rows = [award(1001 + n, 5, "n1", "2021-01-01") for n in range(200)]
    degraded_df = raw(
        spark, [*valid_rows, *new_rows, *[award(3, None, "n1", badge_class=4)] * 30]
    )
    failed_checks_df = suggestions.evaluate_checks(
        suggested_checks, baseline_df, degraded_df
    ).filter(~F.col("holds"))
    assert set(
        collect_rows(failed_checks_df, "column_name", "check", "new_violations")
    ) == {
        ("_id", "key", 30),
        ("_userid", "required", 30),
        ("_class", "allowed_values", 30),
    }


def test_violation_rate_may_increase_by_exactly_the_tolerance(spark):
    def build_violation_counts(num_violations: int):
        rows = [award(user=None if n < num_violations else 1) for n in range(1000)]
        return checks.count_violations(raw(spark, rows), [spec.NULL_USER])

    assert collect_rows(
        checks.compare_violations(build_violation_counts(7), build_violation_counts(8)),
        "passed",
    ) == [(True,)]
    assert collect_rows(
        checks.compare_violations(build_violation_counts(7), build_violation_counts(9)),
        "passed",
    ) == [(False,)]


def test_suggests_allowed_values_for_columns_with_many_frequent_codes(spark):
    codes_df = table(
        spark, [(n % 25, f"c{n % 150}") for n in range(3000)], "code int, label string"
    )
    suggested_checks = suggestions.suggest_checks(codes_df)
    allowed_values = {
        s.column: s.expectation for s in suggested_checks if s.check == "allowed_values"
    }
    assert allowed_values["code"] == f"is one of {', '.join(map(str, range(25)))}"
    assert allowed_values["label"].count(",") == 149
