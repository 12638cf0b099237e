"""Query tests on small synthetic tables with hand-computed results, covering ties, nulls and duplicates."""

from datetime import date, timedelta

import pytest

from tableprep.queries.catalog import QUERIES
from tests.support import TEXT_SCHEMA, parse_timestamp, award, to_multiset, raw, table

NULL_VALUES = (None,) * 6


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on the given tables and returns its rows as a multiset.

    Tables passed as lists are treated as raw award rows.
    """

    def run_query(query_name: str, **tables):
        for name, data in tables.items():
            data = raw(spark, data) if isinstance(data, list) else data
            data.coalesce(2).write.mode("overwrite").parquet(
                str(tmp_path / f"{name}.parquet")
            )
        return to_multiset(QUERIES[query_name](spark, str(tmp_path)))

    return run_query


def create_files_df(spark, *bodies: str):
    rows = [
        (file_id, f"{file_id}.xml", body)
        for file_id, body in enumerate(bodies, start=1)
    ]
    return table(spark, rows, "file_id bigint, file_name string, body string")


def test_dump_diff_compares_raw_rows_and_row_counts(answer):
    before = [
        award(1, name=None),
        award(2),
        award(3),
        award(4),
        award(4),
        award(None),
        award(6),
    ]
    after = [
        award(1, name=None),
        award(3, 11, "teacher"),
        award(4),
        award(5),
        award(5),
        award(6),
    ]
    assert answer("dump_diff", badges_prev=before, badges=after) == to_multiset(
        [
            (2, "removed", 1, 0, None),
            (3, "changed", 1, 1, "_userid,_name"),
            (4, "changed", 2, 1, ""),
            (5, "added", 0, 2, None),
        ]
    )


def test_drift_is_zero_for_identical_and_one_for_disjoint_distributions(answer):
    before = [
        award(name=" A", badge_class=1),
        award(name=None, badge_class=1, tag=None),
    ]
    after = [award(name=name, badge_class=2) for name in ("a", "A ", None)]
    after.append(award(name=None, badge_class=None, date=None))
    assert answer("profile_drift", badges_prev=before, badges=after) == to_multiset(
        [
            ("name", 2, 2, 0, 0, 0.0),
            ("class", 1, 2, 2, 1, 1.0),
            ("tag_based", 2, 1, 0, 1, 0.5),
            ("year", 1, 2, 1, 0, 0.25),
        ]
    )


def test_cohort_retention_counts_each_user_once_per_year(answer):
    years_by_user = {
        0: [2018, 2018, 2020],
        1: [2018],
        2: [2018, 2019, 2020],
        3: [2020],
        -1: [2017],
    }
    rows = [
        award(user=user, date=f"{y}-12-31")
        for user, years in years_by_user.items()
        for y in years
    ]
    assert answer(
        "cohort_retention", badges=[*rows, award(user=1, date=None), NULL_VALUES]
    ) == to_multiset(
        [
            (2018, 0, 3, 3, 1.0),
            (2018, 1, 1, 3, 1 / 3),
            (2018, 2, 2, 3, 2 / 3),
            (2020, 0, 1, 1, 1.0),
        ]
    )


def test_time_to_gold_uses_calendar_days_and_lower_median(answer):
    start = parse_timestamp("2020-01-01 23:00")
    delays = {
        1: timedelta(0),
        2: timedelta(hours=2),
        3: timedelta(10),
        4: timedelta(400),
    }
    rows = [award(user=user, date=start) for user in range(1, 6)]
    rows += [
        award(user=user, date=start + delay, badge_class=1)
        for user, delay in delays.items()
    ] * 2
    rows += [award(user=6, date="2021-01-01"), award(user=6, date=None, badge_class=1)]
    expected = [(2020, 5, 4, 1, 400), (2021, 1, 0, None, None)]
    assert answer("time_to_gold", badges=rows) == to_multiset(expected)


def test_monthly_awards_computes_year_over_year_ratio(answer):
    rows = [award(user=1, date="2019-03-31 23:59:59.999")] * 2
    rows += [award(user=None, date="2019-04-01"), award(date=None)]
    rows += [award(user=user, date="2020-03-01") for user in (1, 0, -1)]
    assert answer("monthly_awards", badges=rows) == to_multiset(
        [
            (date(2019, 3, 1), 2, 1, 1, 2, None),
            (date(2019, 4, 1), 1, 0, 0, 3, None),
            (date(2020, 3, 1), 3, 2, 1, 6, 1.5),
        ]
    )


def test_subtotals_are_distinguished_from_null_groups(answer):
    rows = [
        award(user=-1),
        award(user=-1),
        award(user=2, badge_class=2**40),
        NULL_VALUES,
    ]
    assert answer("year_class_totals", badges=rows) == to_multiset(
        [
            ("year_class", 2020, 3, 2, 1),
            ("year_class", 2020, None, 1, 1),
            ("year_class", None, None, 1, 0),
            ("year", 2020, None, 3, 2),
            ("year", None, None, 1, 0),
            ("class", None, 3, 2, 1),
            ("class", None, None, 2, 1),
            ("total", None, None, 4, 2),
        ]
    )


def test_top_badges_per_year_breaks_ties_by_name(answer):
    rows = [award(name=name) for name in "kjihgfedcba"]
    rows += [award(user=user, name=" K") for user in (None, 11, 11, 12, 12)] + [
        award(name=None)
    ]
    tied_rows = [
        (2020, rank, name, 1, 1, 1 / 16)
        for rank, name in enumerate("abcdefghi", start=2)
    ]
    assert answer("top_badges_per_year", badges=rows) == to_multiset(
        [(2020, 1, "k", 6, 3, 6 / 16), *tied_rows]
    )


def test_users_with_equal_medal_counts_have_same_rank(answer):
    medals = {1: [1], 2: [2, 2, 3], 3: [3, 2, 2], 4: [9], -1: [1, 1]}
    rows = [
        award(user=user, badge_class=c)
        for user, classes in medals.items()
        for c in classes
    ]
    day = parse_timestamp("2020-06-01")
    assert answer(
        "user_medal_table", badges=[*rows, (1, 0, None, None, None, None)]
    ) == to_multiset(
        [
            (1, 1, 1, 0, 0, 1, day, day, 1),
            (2, 3, 0, 2, 1, 1, day, day, 2),
            (3, 3, 0, 2, 1, 1, day, day, 2),
            (4, 1, 0, 0, 0, 1, day, day, 4),
            (0, 1, 0, 0, 0, 0, None, None, 4),
        ]
    )


def test_tag_leaders_rank_by_class_then_date_then_user(answer):
    tag_awards = [
        (5, 3, 2010),
        (5, 1, 2022),
        (5, 1, 2023),
        (4, 2, 2015),
        (3, 2, 2015),
        (2, 2, 2016),
    ]
    rows = [
        award(1, user, "SQL ", f"{year}-01-01", c, True) for user, c, year in tag_awards
    ] * 2
    rows += [
        award(1, 9, "sql", badge_class=1),
        award(1, 8, "sql", badge_class=0, tag=True),
    ]
    assert answer("tag_leaders", badges=rows) == to_multiset(
        [
            ("sql", 1, 5, 1, parse_timestamp("2022-01-01"), 4),
            ("sql", 2, 3, 2, parse_timestamp("2015-01-01"), 4),
            ("sql", 3, 4, 2, parse_timestamp("2015-01-01"), 4),
        ]
    )


def test_next_badge_orders_by_date_then_id_with_nulls_last(answer):
    rows = [award(None, 1, "c"), award(2, 1, "b"), award(1, 1, "a"), award(1, 1, "a")]
    rows += [
        award(9, 2, "a", "2019-01-01"),
        award(1, 2, "b"),
        award(5, -1, "a"),
        award(6, -1, "z"),
    ]
    assert answer("next_badge", badges=rows) == to_multiset(
        [("a", 1, "b", 2, 2 / 3), ("a", 2, "a", 1, 1 / 3), ("b", 1, "c", 1, 1.0)]
    )


def test_co_occurrence_requires_five_distinct_users(answer):
    users_by_badge = {"a": range(8), "B": range(3, 9), "c": range(4), "d": [9, -1]}
    rows = [
        award(user=user, name=name)
        for name, users in users_by_badge.items()
        for user in users
    ] * 2
    assert answer("badge_co_occurrence", badges=rows) == to_multiset(
        [("a", "b", 5, 8, 6, 5 * 10 / 48)]
    )


def test_daily_volume_baseline_uses_same_weekday_of_previous_eight_weeks(answer):
    mondays = [
        parse_timestamp("2020-01-06") + timedelta(weeks=week) for week in range(11)
    ]
    volumes = [6] * 8 + [0, 17, 18]
    rows = [award(date=day) for day, n in zip(mondays, volumes) for _ in range(n)]
    warmup_outliers = [(day.date(), 6, 0.0, "spike") for day in mondays[:4]]
    later_outliers = [
        (mondays[8].date(), 0, 6.0, "drop"),
        (mondays[10].date(), 18, 6.0, "spike"),
    ]
    assert answer("daily_volume_outliers", badges=[*rows, NULL_VALUES]) == to_multiset(
        warmup_outliers + later_outliers
    )


def test_name_class_conflicts_breaks_ties_by_lowest_class(answer):
    rows = [award(name="A", badge_class=c) for c in (3, 3, 2, 2, 1, 4, None)]
    rows += [
        award(name="b", badge_class=c, tag=t)
        for c, t in [(1, False), (2, True), (3, None)]
    ]
    assert answer("name_class_conflicts", badges=rows) == to_multiset(
        [("a", 5, 3, 2, 3)]
    )


def test_name_variants_differ_only_by_spaces_and_case(answer):
    names = ["ab", "ab", "AB", "AB", " ab", "ab\t", "", " ", None, None]
    assert answer(
        "name_variants", badges=[award(name=name) for name in names]
    ) == to_multiset([("ab", 3, 5, "AB", 2), ("", 2, 2, "", 1)])


def test_value_shapes_collapse_runs_of_ascii_digits_and_letters(spark, answer):
    rows = [
        ("12", "", "x", "2019-02-15T17:36", "é1", None),
        ("007", " 1", "x", None, "é22", None),
    ]
    assert answer(
        "value_shapes", badges_text=table(spark, rows, TEXT_SCHEMA)
    ) == to_multiset(
        [
            ("_id", "9", 2, "007"),
            ("_userid", "", 1, ""),
            ("_userid", " 9", 1, " 1"),
            ("_date", "9-9-9a9:9", 1, "2019-02-15T17:36"),
            ("_date", None, 1, None),
            ("_class", "é9", 2, "é1"),
            ("_tagbased", None, 2, None),
        ]
    )


def test_candidate_keys_treat_null_as_a_value(answer):
    rows = [award(1, 1, "a"), award(2, 1, "A"), award(3, 2, "a"), award(None, 2, "a")]
    rows += [award(None, 3, "a"), award(4, 4, "a")]
    stats_by_key = {row[0]: row[1:] for row in answer("candidate_keys", badges=rows)}
    expected = {
        "_id": (5, 1, 1, 2, False),
        "_userid": (4, 2, 2, 0, False),
        "_name": (2, 1, 4, 0, False),
        "_id,_userid": (6, 0, 0, 2, False),
        "_id,_name": (5, 1, 1, 2, False),
        "_userid,_name": (5, 1, 1, 0, False),
        "_id,_userid,_name": (6, 0, 0, 2, False),
    }
    expected_with_constant_date = {
        f"{key},_date": stats for key, stats in expected.items()
    }
    assert stats_by_key == {
        **expected,
        **expected_with_constant_date,
        "_date": (1, 1, 5, 0, False),
    }
    assert ("_id", 3, 0, 0, 0, True) in answer("candidate_keys", badges=rows[:3])


def test_xml_schema_inference_falls_back_to_string_on_one_invalid_value(spark, answer):
    files_df = create_files_df(
        spark,
        '<b><row A=" +1" B="TRUE" C="2020-02-29" D="1"/><row A="2" D=""/></b>',
        '<b><row A="3" C="2021-02-29" d="2020-01-01 10:00:00Z"/></b>',
        '<b><row A="cut off"/>',
    )
    assert answer("xml_infer_schema", badge_xml_files=files_df) == to_multiset(
        [
            ("A", 2, 3, 3, 0, 0, "bigint"),
            ("B", 1, 1, 0, 1, 0, "boolean"),
            ("C", 2, 2, 0, 0, 1, "string"),
            ("D", 1, 2, 1, 0, 0, "string"),
            ("d", 1, 1, 0, 0, 1, "timestamp"),
        ]
    )


def test_profile_any_table_treats_nan_as_largest_number(spark, answer):
    nan = float("nan")
    min_ts = parse_timestamp("2001-01-01")
    max_ts = parse_timestamp("2002-01-01")
    items_df = table(
        spark, [(0.0, "a"), (-0.0, "A"), (nan, "a"), (None, None)], "x double, s string"
    )
    events_df = table(spark, [(max_ts, None), (min_ts, None)], "t timestamp_ntz, n int")
    assert answer(
        "profile_any_table", lineitem=items_df, events=events_df
    ) == to_multiset(
        [
            ("lineitem", "x", 4, 1, 3, 0.0, nan, None, None),
            ("lineitem", "s", 4, 1, 3, None, None, None, None),
            ("events", "t", 2, 0, 2, None, None, min_ts, max_ts),
            ("events", "n", 2, 2, 1, None, None, None, None),
        ]
    )


def test_award_is_misdated_only_if_over_a_week_from_both_neighbours(answer):
    days = [
        "2020-01-20",
        "2020-01-12",
        "2020-01-20",
        "2020-01-27",
        "2020-01-20",
        "2099-01-01",
    ]
    rows = [
        award(award_id, date=day) for award_id, day in enumerate([*days, "2020-01-21"])
    ]
    baseline_ts = parse_timestamp("2020-01-20")
    assert answer(
        "misdated_awards", badges=[*rows, rows[1], NULL_VALUES]
    ) == to_multiset(
        [
            (
                1,
                parse_timestamp("2020-01-12"),
                2,
                baseline_ts,
                baseline_ts,
                "backdated",
            ),
            (
                5,
                parse_timestamp("2099-01-01"),
                1,
                baseline_ts,
                parse_timestamp("2020-01-21"),
                "postdated",
            ),
        ]
    )


def test_invisible_chars_are_counted_once_per_row(answer):
    names = ["a\t\tb", "a\t\tb", " c\t ", "d\u200be", "f g", None]
    assert answer(
        "hidden_characters", badges=[award(name=name) for name in names]
    ) == to_multiset([("U+0009", 2, 3, 1, "a\t\tb"), ("U+200B", 1, 1, 0, "d\u200be")])


def test_column_dependencies_counts_rows_differing_from_mode(answer):
    pairs = [("a", 1), ("a", 1), ("a", 2), ("b", 2), ("c", 2), ("c", None)]
    result = answer(
        "column_dependencies", badges=[award(name=n, badge_class=c) for n, c in pairs]
    )
    assert len(result) == 12
    assert {("_name", "_class", 5, 1, 2), ("_class", "_name", 5, 2, 2)} <= set(result)
    assert {("_userid", "_name", 6, 3, 3), ("_name", "_tagbased", 6, 0, 0)} <= set(
        result
    )


def test_redelivered_files_reference_first_file_with_same_body(spark, answer):
    files_df = create_files_df(spark, "<é/>", "<b/>", "<é/>", "<b/> ", "<é/>")
    assert answer("redelivered_files", badge_xml_files=files_df) == to_multiset(
        [(3, 1, 3, 5), (5, 1, 3, 5)]
    )
