"""Collect, save, display and check job reports."""

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tableprep.functions.columns import cols
from tableprep.sources import filesystem
from tableprep.sources.local import collect_to_local_df
from tableprep.sources.parquet import write_parquet
from tableprep.sources.scratch import save, new_scratch_path

logger = logging.getLogger(__name__)

Result = TypeVar("Result")

_CONCURRENT_JOBS = 8
_ROW_AS_JSON = "to_json(struct(*), map('ignoreNullFields', 'false'))"


class VerificationError(RuntimeError):
    """Raised when the data read back does not match the data written."""


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


class Report(dict[str, DataFrame]):
    """A mapping of section names to DataFrames."""

    def fetch(self) -> "Report":
        """Collect every section to the driver as a local DataFrame. All must be of bounded size."""
        return self._each(lambda _name, section: collect_to_local_df(section))

    def save(self, path: str | None = None) -> "Report":
        """Write every section as Parquet to ``<path>/<section>`` and return the saved report.

        Without a path, the report is written to the shared checkpoint directory. In that case,
        sections already on the driver are written as JSON Lines, which avoids a Spark job.
        """
        spark = self._spark
        output_dir = path or new_scratch_path(spark, "report")

        def write_section(name: str, section: DataFrame) -> DataFrame:
            if path:
                return write_parquet(section, f"{output_dir}/{name}").read()
            if not section.isLocal():
                return save(spark, section, f"{output_dir}/{name}")
            lines = [
                f"{line}\n" for (line,) in section.selectExpr(_ROW_AS_JSON).collect()
            ]
            filesystem.write_text(spark, f"{output_dir}/{name}.json", "".join(lines))
            return section

        saved_report = self._each(write_section)
        logger.info("saved %s in %s", ", ".join(self), output_dir)
        return saved_report

    def show(self, max_rows: int = 200) -> None:
        """Print each section in ascending order, nulls first. Spark indicates when rows are omitted."""
        for name, section in self.items():
            print(f"== {name}")
            section.orderBy(*cols(section.columns)).show(max_rows, truncate=False)

    def require_matches(self, *sections: str) -> None:
        """Raise :class:`VerificationError` if ``matches`` is false for any row in ``sections``."""
        for name in sections:
            mismatches = self[name].filter("NOT matches").take(5)
            if mismatches:
                raise VerificationError(f"{name} failed: {mismatches}")

    @property
    def _spark(self) -> SparkSession:
        return next(iter(self.values())).sparkSession

    def _each(self, func: Callable[[str, DataFrame], DataFrame]) -> "Report":
        actions = [partial(func, name, section) for name, section in self.items()]
        return Report(zip(self, run_concurrently(self._spark, actions)))
