"""Profile the size and data quality of a raw table."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.columns import col, cols, quoted, total
from tableprep.functions.convert import get_type_name
from tableprep.operators import checks, profiling
from tableprep.operators.cleaning import (
    cast_fields,
    presence_flag_names,
    get_raw_types,
    typed,
    with_presence_flags,
)
from tableprep.operators.keys import count_duplicate_keys, find_duplicate_keys
from tableprep.plans.report import Report, run_concurrently
from tableprep.sources import xml
from tableprep.sources.local import collect_to_local_df, create_local_df
from tableprep.sources.scratch import temporary_tables
from tableprep.spec import TableSpec

COUNTS_SCHEMA = "section string, item string, n bigint"
_TYPES_SCHEMA = (
    "column_name string, expected_type string, actual_type string, uncastable bigint"
)


def summarize(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute only the profile's one-row summary, reading each column once."""
    typed_df = typed(raw, spec.fields)
    label_counts_df = typed_df.groupBy(col(spec.label.raw)).agg(
        F.count("*").alias("total_records"),
        *[F.count_if(rule.broken()).alias(rule.tally) for rule in spec.headlines],
    )
    totals_df = label_counts_df.agg(
        F.count("*").alias(_unique_labels_metric_name(spec)),
        *[total(col(name)).alias(name) for name in label_counts_df.columns[1:]],
    )
    duplicate_key_count = count_duplicate_keys(typed_df, spec.key.raw).scalar()
    return _select_summary(
        totals_df.withColumn(_duplicate_keys_metric_name(spec), duplicate_key_count),
        spec,
    )


def profile(raw: DataFrame, spec: TableSpec, report_to: str | None = None) -> Report:
    """Profile a raw table, with typed or all-string columns, in three aggregation scans.

    One scan computes all counts and ranges grouped by the category columns, one counts the
    labels and one finds duplicate keys. The report has these sections:

    ``counts``
        ``section``, ``item`` and ``n`` for the rows, nulls, distributions and checks.
    ``summary``, ``types``, ``nulls``, ``ranges``, ``preview``
        Summary metrics, expected and actual types, null percentages, min/max values and 10 rows.
    samples
        The 20 most frequent labels, 10 duplicate keys, and 10 violations per rule with ``shown`` set.
    """
    spark = raw.sparkSession
    typed_df = typed(raw, spec.fields)
    with temporary_tables(spark) as materialize:
        metrics_df, label_counts_df, duplicate_keys_df = run_concurrently(
            spark,
            [
                lambda: materialize(_compute_metrics(raw, spec)),
                lambda: materialize(profiling.group_sizes(typed_df, spec.label.raw)),
                lambda: materialize(find_duplicate_keys(typed_df, spec.key.raw)),
            ],
        )
        details = Report(
            overall=_aggregate_totals(
                spec, metrics_df, label_counts_df, duplicate_keys_df
            ),
            preview=profiling.preview(typed_df),
        )
        if spec.ranges:
            details["ranges"] = _aggregate_ranges(spec, metrics_df)
        details[f"top_{spec.label.name}s"] = profiling.largest_groups(label_counts_df)
        details[_duplicate_keys_metric_name(spec)] = profiling.preview(
            duplicate_keys_df, order_by=[spec.key.raw]
        )
        for rule in spec.rules:
            if rule.shown:
                details[rule.tally] = checks.sample_violations(typed_df, rule)
        details = details.fetch()

        totals_df = details.pop("overall")
        totals = totals_df.first()
        return Report(
            counts=_build_counts_section(raw, spec, totals, metrics_df),
            summary=collect_to_local_df(_select_summary(totals_df, spec)),
            types=_build_types_section(raw, spec, totals),
            nulls=_build_nulls_section(raw, totals),
            **details,
        ).save(report_to)


def profile_xml(
    spark: SparkSession,
    dump: xml.XmlDump,
    spec: TableSpec,
    report_to: str | None = None,
) -> Report:
    """Profile the records of an XML dump, parsing it once. ``rejects`` lists the malformed input."""
    with temporary_tables(spark) as materialize:
        entries_df = dump.written(dump.entries(spark, spec.fields), materialize)
        rejects_report, profile_report = run_concurrently(
            spark,
            [
                partial(Report(rejects=xml.rejects(entries_df)).save, report_to),
                partial(profile, xml.records(entries_df).drop("file"), spec, report_to),
            ],
        )
        return Report(profile_report | rejects_report)


def _unique_labels_metric_name(spec: TableSpec) -> str:
    return f"unique_{spec.label.name}s"


def _duplicate_keys_metric_name(spec: TableSpec) -> str:
    return f"duplicate_{spec.key.name}s"


def _compute_metrics(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute counts and min/max values per category combination. Min/max names start with ``_``."""
    presence_flags = presence_flag_names(spec.fields)
    typed_df = typed(with_presence_flags(raw, spec.fields), spec.fields)
    cast_exprs = cast_fields(typed_df, spec.fields)
    rules_by_metric = {rule.tally: rule for rule in (*spec.rules, *spec.headlines)}
    metric_exprs = {
        "total_records": F.count("*"),
        **{
            f"filled_{i}": F.count(column) for i, column in enumerate(cols(raw.columns))
        },
        **{
            f"present_{f.name}": F.count_if(col(flag))
            for f, flag in presence_flags.items()
        },
        **{f"valid_{f.name}": F.count(expr) for f, expr in cast_exprs.items()},
        **{
            metric: F.count_if(rule.broken())
            for metric, rule in rules_by_metric.items()
        },
        **{f"_min_{field.name}": F.min(col(field.raw)) for field in spec.ranges},
        **{f"_max_{field.name}": F.max(col(field.raw)) for field in spec.ranges},
    }
    category_cols = cols(field.raw for field in spec.categories.values())
    return typed_df.groupBy(*category_cols).agg(
        *[expr.alias(name) for name, expr in metric_exprs.items()]
    )


def _aggregate_totals(
    spec: TableSpec,
    metrics: DataFrame,
    label_counts: DataFrame,
    duplicate_keys: DataFrame,
) -> DataFrame:
    """Aggregate all counts into a single row of table-level totals."""
    count_cols = [
        name for name in metrics.columns[len(spec.categories) :] if name[0] != "_"
    ]
    totals_df = (
        metrics.groupBy().sum(*map(quoted, count_cols)).toDF(*count_cols).fillna(0)
    )
    return totals_df.withColumns(
        {
            _unique_labels_metric_name(spec): profiling.row_count(
                label_counts
            ).scalar(),
            _duplicate_keys_metric_name(spec): profiling.row_count(
                duplicate_keys
            ).scalar(),
        }
    )


def _aggregate_ranges(spec: TableSpec, metrics: DataFrame) -> DataFrame:
    return metrics.agg(
        *[
            agg_func(col(f"_{prefix}_{field.name}")).alias(f"{prefix}_{field.name}")
            for field in spec.ranges
            for prefix, agg_func in (("min", F.min), ("max", F.max))
        ]
    )


def _select_summary(totals: DataFrame, spec: TableSpec) -> DataFrame:
    rule_metrics = [rule.tally for rule in spec.headlines]
    summary_cols = [
        "total_records",
        _unique_labels_metric_name(spec),
        _duplicate_keys_metric_name(spec),
        *rule_metrics,
    ]
    return totals.select(*cols(summary_cols))


def _null_counts(raw: DataFrame, totals: Row) -> list[tuple[str, int]]:
    row_count = totals.total_records
    return [
        (name, row_count - totals[f"filled_{i}"]) for i, name in enumerate(raw.columns)
    ]


def _build_counts_section(
    raw: DataFrame, spec: TableSpec, totals: Row, metrics: DataFrame
) -> DataFrame:
    attributes = {field.raw: field.attribute for field in spec.fields}
    check_metrics = [
        _duplicate_keys_metric_name(spec),
        _unique_labels_metric_name(spec),
        *(rule.tally for rule in spec.rules),
    ]
    null_counts = _null_counts(raw, totals)
    items = [
        ("rows", "total", totals.total_records),
        *[("nulls", attributes.get(name.lower(), name), n) for name, n in null_counts],
        *[("checks", metric, totals[metric]) for metric in check_metrics],
    ]
    # Dirty data can give a category unbounded cardinality, so don't collect distributions to the driver.
    distribution_dfs = [
        metrics.groupBy(
            F.lit(section).alias("section"),
            F.coalesce(col(field.raw).cast("string"), F.lit("null")).alias("item"),
        ).agg(F.sum("total_records").alias("n"))
        for section, field in spec.categories.items()
    ]
    scalars_df = create_local_df(raw.sparkSession, items, COUNTS_SCHEMA).coalesce(1)
    return reduce(DataFrame.unionByName, distribution_dfs, scalars_df)


def _build_types_section(raw: DataFrame, spec: TableSpec, totals: Row) -> DataFrame:
    rows = [
        (
            f.raw,
            f.type,
            get_type_name(actual),
            totals[f"present_{f.name}"] - totals[f"valid_{f.name}"],
        )
        for f, actual in zip(spec.fields, get_raw_types(raw, spec.fields))
    ]
    return create_local_df(raw.sparkSession, rows, _TYPES_SCHEMA)


def _build_nulls_section(raw: DataFrame, totals: Row) -> DataFrame:
    schema = "column_name string, null_count bigint"
    null_counts_df = create_local_df(
        raw.sparkSession, _null_counts(raw, totals), schema
    )
    null_pct = profiling.percentage(
        F.col("null_count"), F.lit(totals.total_records).cast("bigint")
    )
    return collect_to_local_df(null_counts_df.withColumn("null_pct", null_pct))
