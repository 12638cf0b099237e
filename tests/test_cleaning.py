from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tableprep.badges import BADGES
from tableprep.functions.convert import convert
from tableprep.operators.cleaning import (
    clean,
    failed_columns,
    invalid_values,
    type_audit,
    typed,
)
from tests.support import (
    TEXT_SCHEMA,
    parse_timestamp,
    award,
    to_multiset,
    create_cleaned_df,
    raw,
    collect_rows,
    table,
)

PARSING_CASES = {
    "bigint": {
        "12": 12,
        " +007 ": 7,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            ["9223372036854775808", "12.5", "1e3", "", "-", "1\n", "\t1", "٣", None]
        ),
    },
    "int": {"2147483647": 2**31 - 1, "3000000000": None},
    "boolean": {
        **dict.fromkeys(["True", " t ", "YES", "y", "1"], True),
        **dict.fromkeys(["FALSE", "f", "No", "n", "0"], False),
        **dict.fromkeys(["maybe", "2", "", "true\t", None]),
    },
    "timestamp": {
        "2019-02-15T17:36:41.221": parse_timestamp("2019-02-15 17:36:41.221"),
        " 2019-02-15 17:36:41 ": parse_timestamp("2019-02-15 17:36:41"),
        "2020-02-29": parse_timestamp("2020-02-29"),
        "2021-03-14T02:30:00Z": parse_timestamp("2021-03-14 02:30"),
        "2019-12-31T23:59:59.9999999": parse_timestamp("2019-12-31 23:59:59.999999"),
        "2020-01-01T01:00:00.5+02:00": parse_timestamp("2019-12-31 23:00:00.5"),
        "2019-12-31T23:45:00-00:30": parse_timestamp("2020-01-01 00:15"),
        **dict.fromkeys(
            ["2019-02-29", "2019", "2019-2-5", "2019-02-15T17:36", "2019-02-15Z"]
        ),
        **dict.fromkeys(
            ["2019-02-15T24:00:00", "2019-02-15T10:00:00+25:00", "0000-01-01", "now"]
        ),
        **dict.fromkeys(
            ["2019-02-15T10:00:00.", "2019-02-30T10:00:00+01:00", "", None]
        ),
    },
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("target", PARSING_CASES)
def test_string_parsing_is_independent_of_ansi_mode(spark, target, ansi):
    input_df = table(spark, [(text,) for text in PARSING_CASES[target]], "text string")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        parsed_df = input_df.withColumn(
            "value", convert(F.col("text"), input_df.schema[0].dataType, target)
        )
        assert dict(collect_rows(parsed_df)) == PARSING_CASES[target]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.parametrize(
    ("source", "value", "target", "expected"),
    [
        ("bigint", 3_000_000_000, "int", None),
        ("double", 3.0, "int", 3),
        ("double", 3.5, "int", None),
        ("double", float("nan"), "bigint", None),
        ("decimal(5,1)", Decimal("4.0"), "bigint", 4),
        (
            "date",
            parse_timestamp("2020-02-29").date(),
            "timestamp",
            parse_timestamp("2020-02-29"),
        ),
        (
            "timestamp",
            datetime(2020, 11, 1, 9, 30, tzinfo=UTC),
            "timestamp",
            parse_timestamp("2020-11-01 09:30"),
        ),
        ("bigint", 1, "boolean", True),
    ],
)
def test_typed_values_convert_losslessly_or_become_null(
    spark, source, value, target, expected
):
    df = table(spark, [(value,)], f"v {source}")
    assert collect_rows(
        df.select(convert(F.col("v"), df.schema[0].dataType, target))
    ) == [(expected,)]


def test_cleaning_preserves_all_rows_and_returns_clean_schema(spark):
    raw_rows = [
        award(),
        award(),
        award(user=-1, name="N/A", badge_class=9),
        (None,) * 6,
    ]
    result_df = clean(raw(spark, raw_rows).withColumn("_extra", F.lit(1)), BADGES)
    assert result_df.schema == BADGES.clean_schema
    assert to_multiset(result_df) == to_multiset(
        [
            *[(1, 10, "teacher", parse_timestamp("2020-06-01"), 3, False, 2020)] * 2,
            (1, -1, "n/a", parse_timestamp("2020-06-01"), 9, False, 2020),
            (None,) * 7,
        ]
    )


def test_name_cleaning_only_trims_spaces_and_lowercases(spark):
    names = {
        "  A  B ": "a  b",
        "A\t": "a\t",
        "\xa0A": "\xa0a",
        "   ": "",
        "İΣ": "İΣ".lower(),
    }
    first_pass = [
        name
        for (name,) in collect_rows(
            create_cleaned_df(spark, [award(name=n) for n in names]), "name"
        )
    ]
    second_pass = [
        name
        for (name,) in collect_rows(
            create_cleaned_df(spark, [award(name=n) for n in first_pass]), "name"
        )
    ]
    assert first_pass == second_pass == list(names.values())


def test_raw_column_lookup_is_case_insensitive(spark):
    renamed_df = raw(spark, [award()]).toDF(
        *(f"_{field.attribute}" for field in BADGES.fields)
    )
    assert collect_rows(
        clean(typed(renamed_df, BADGES.fields), BADGES), "id", "name"
    ) == [(1, "teacher")]


@pytest.fixture
def junk(spark):
    return table(
        spark, [("zz", None, "x", "2020-01-01", "3000000000", "")], TEXT_SCHEMA
    )


def test_lenient_cleaning_nulls_and_reports_uncastable_values(junk):
    assert collect_rows(clean(junk, BADGES)) == [
        (None, None, "x", parse_timestamp("2020-01-01"), None, None, 2020)
    ]
    assert collect_rows(junk.select(failed_columns(junk, BADGES.fields))) == [
        ("_id,_class,_tagbased",)
    ]
    assert collect_rows(invalid_values(junk, BADGES.fields)) == [
        ("Id", "zz"),
        ("Class", "3000000000"),
        ("TagBased", ""),
    ]
    audit = collect_rows(type_audit(junk, BADGES.fields), "present", "uncastable")
    assert audit == [(1, 1), (0, 0), (1, 0), (1, 0), (1, 1), (1, 1)]


def test_strict_cleaning_raises_on_invalid_values_but_allows_nulls(spark, junk):
    with pytest.raises(SparkRuntimeException, match="_id is not a valid bigint: 'zz'"):
        clean(junk, BADGES, on_error="fail").collect()
    nulls_df = table(spark, [(None,) * 6], TEXT_SCHEMA)
    assert collect_rows(clean(nulls_df, BADGES, on_error="fail")) == [(None,) * 7]
