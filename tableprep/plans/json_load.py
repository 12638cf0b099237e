"""Load a column of JSON documents that have no declared schema."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.columns import total
from tableprep.plans.report import Report, run_concurrently
from tableprep.sources import json_values
from tableprep.sources.local import create_local_df
from tableprep.sources.parquet import read_parquet, validate_no_overlap, write_parquet

_RECONCILIATION_SCHEMA = (
    "item string, expected bigint, stored bigint, reported bigint, matches boolean"
)


@dataclass(frozen=True)
class JsonStore:
    """Shredded JSON documents, stored as three Parquet tables under ``path``.

    ``values`` holds every value (see :func:`~tableprep.sources.json_values.shred`), ``invalid`` the
    quarantined documents, unchanged, and ``paths`` the type and presence counts per JSON path.
    """

    spark: SparkSession
    path: str

    def load(
        self, rows: DataFrame, column: str, key: str, report_to: str | None = None
    ) -> Report:
        """Overwrite the store with the documents in ``column``, each identified by its row's ``key``.

        The report contains ``paths``, the merged ``schema`` and a ``reconciliation`` of the parsed,
        stored and reported counts. A mismatch raises an error after the report is saved.
        """
        validate_no_overlap(self.spark, self.path, *filter(None, [report_to]))
        values_df = self._write("values", json_values.shred(rows, column, key))
        is_invalid = F.col("json_type") == json_values.INVALID
        is_root = _is_root()
        invalid_df = values_df.filter(is_invalid).select(
            "key", "row", F.col("value").alias("document")
        )
        count_exprs = [
            F.count_if(is_root),
            F.count("*"),
            total("row_values"),
            F.count_if(is_invalid),
        ]
        (
            paths_df,
            stored_invalid,
            input_count,
            (root_count, stored_count, parsed_count, expected_invalid),
        ) = run_concurrently(
            self.spark,
            [
                lambda: self._write("paths", json_values.profile_paths(values_df)),
                lambda: self._write("invalid", invalid_df).count(),
                rows.count,
                values_df.agg(*count_exprs).first,
            ],
        )
        conditions = [is_root, F.lit(True), is_invalid]
        reported_counts = paths_df.agg(
            *[total(F.when(cond, F.col("n"))) for cond in conditions]
        ).first()
        items = [
            ("rows", input_count, root_count),
            ("values", parsed_count, stored_count),
            ("invalid", expected_invalid, stored_invalid),
        ]
        reconciliation_rows = [
            (*item, n, item[1] == item[2] == n)
            for item, n in zip(items, reported_counts)
        ]
        report = Report(
            paths=paths_df,
            schema=json_values.merge_types(paths_df),
            reconciliation=create_local_df(
                self.spark, reconciliation_rows, _RECONCILIATION_SCHEMA
            ),
        ).save(report_to)
        report.require_matches("reconciliation")
        return report

    def read(self, table: str = "values") -> DataFrame:
        return read_parquet(self.spark, f"{self.path}/{table}")

    def typed(self) -> DataFrame:
        """Return each valid ``document`` cast to the merged schema, with its ``key`` and ``row``.

        Every JSON key becomes a field, so this suits documents with fixed rather than dynamic keys.
        Numbers are rounded to doubles here; ``values`` preserves their original text.
        """
        merged_types_df = json_values.merge_types(self.read("paths")).select(
            "path", "merged_type"
        )
        document = F.col("document").cast(
            json_values.build_nested_type(dict(merged_types_df.collect()))
        )
        is_valid = ~F.col("json_type").isin(json_values.MISSING, json_values.INVALID)
        return self.read().filter(_is_root() & is_valid).select("key", "row", document)

    def _write(self, table: str, rows: DataFrame) -> DataFrame:
        return write_parquet(rows, f"{self.path}/{table}").read()


def _is_root() -> Column:
    return F.col("path") == json_values.ROOT
