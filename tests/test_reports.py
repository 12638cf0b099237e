import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tableprep.operators.profiling import preview
from tableprep.plans.report import Report, VerificationError
from tableprep.sources.local import collect_to_local_df, create_local_df
from tableprep.sources.scratch import get_scratch_root
from tableprep.sources.settings import session_settings
from tests.support import collect_rows


def test_preview_does_not_read_later_partitions(spark):
    guarded_id = F.when(F.col("id") < 100, F.col("id")).otherwise(
        F.raise_error("read too far")
    )
    df = spark.range(0, 10_000, 1, 100).select(guarded_id)
    assert collect_rows(collect_to_local_df(preview(df))) == [(n,) for n in range(10)]


def test_report_is_saved_to_scratch_root_by_default(spark):
    root = Path(get_scratch_root(spark))
    existing_reports = set(root.glob("report-*"))
    small_df = create_local_df(
        spark, [("a\nb", None), ("é", 2)], "item string, n bigint"
    )
    report = Report(small=small_df, large=spark.range(3)).save()

    (report_dir,) = set(root.glob("report-*")) - existing_reports
    lines = (report_dir / "small.json").read_text("utf-8").splitlines()
    assert list(map(json.loads, lines)) == [
        {"item": "a\nb", "n": None},
        {"item": "é", "n": 2},
    ]
    assert (
        spark.read.parquet(str(report_dir / "large")).count()
        == report["large"].count()
        == 3
    )


def test_mismatch_in_required_section_raises(spark):
    checks_df = create_local_df(
        spark, [(2019, True), (2020, False)], "year int, matches boolean"
    )
    report = Report(sound=checks_df.filter("matches"), unsound=checks_df)
    report.require_matches("sound")
    with pytest.raises(VerificationError, match="unsound.*2020"):
        report.require_matches("sound", "unsound")


def test_session_settings_are_restored_after_error(spark):
    set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_value = spark.conf.get(set_key)
    with pytest.raises(KeyError), session_settings(
        spark, {set_key: "3", unset_key: "5"}
    ):
        assert (spark.conf.get(set_key), spark.conf.get(unset_key)) == ("3", "5")
        raise KeyError
    assert (spark.conf.get(set_key), spark.conf.get(unset_key, None)) == (
        original_value,
        None,
    )
