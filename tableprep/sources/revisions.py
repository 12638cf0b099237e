"""Batches of changed rows staged alongside a dataset until they are merged into it."""

from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame

from tableprep.functions.columns import col
from tableprep.sources import filesystem
from tableprep.sources.parquet import Dataset, UnsafeDestinationError

_COMPLETE_MARKER = "_complete"


@dataclass(frozen=True)
class RevisionStore:
    """Plain Parquet tables in the dataset's ``_revisions/``, each named ``<number>-<change id>``.

    Revisions are immutable. A revision is pending until the dataset has applied a change whose ID
    is the name of that revision or of a later one.
    """

    store: Dataset

    def append(self, df: DataFrame, change_id: str) -> None:
        """Write ``df`` as the next revision, unless ``change_id`` already has a complete one."""
        names = self._names()
        if any(
            name.partition("-")[2] == change_id and self._is_complete(name)
            for name in names
        ):
            return
        next_number = int(names[-1].partition("-")[0]) + 1 if names else 0
        revision_dir = f"{self._folder}/{next_number:012d}-{change_id}"
        cast_columns = [
            col(field.name).cast(field.dataType) for field in self.store.schema
        ]
        df.select(*cast_columns).write.parquet(revision_dir, compression="snappy")
        filesystem.write_text(
            self.store.spark, f"{revision_dir}/{_COMPLETE_MARKER}", ""
        )

    def waiting(self) -> list[str]:
        """Return the names of fully written revisions that are still pending, newest first."""
        pending = takewhile(
            lambda name: not self.store.has_applied(name), reversed(self._names())
        )
        return [name for name in pending if self._is_complete(name)]

    def read(self, names: list[str]) -> DataFrame:
        revision_dirs = [f"{self._folder}/{name}" for name in names]
        return self.store.spark.read.schema(self.store.schema).parquet(*revision_dirs)

    def require_no_other_columns(self, names: list[str]) -> None:
        """Raise if the first revision in ``names`` has columns missing from the dataset schema."""
        revision_columns = self.store.spark.read.parquet(
            f"{self._folder}/{names[0]}"
        ).columns
        if extra_columns := sorted(
            set(revision_columns) - set(self.store.schema.names)
        ):
            raise UnsafeDestinationError(
                f"{self._folder} also has {', '.join(extra_columns)}"
            )

    def require_settled(self) -> None:
        """Raise if a job reading only the dataset's base files would miss pending changes."""
        pending = self.waiting()
        if pending and not self.read(pending).isEmpty():
            raise UnsafeDestinationError(
                f"{self.store.path} has revisions; settle them first"
            )

    @property
    def _folder(self) -> str:
        return f"{self.store.path}/_revisions"

    def _names(self) -> list[str]:
        return sorted(filesystem.names_in(self.store.spark, self._folder))

    def _is_complete(self, name: str) -> bool:
        return filesystem.exists(
            self.store.spark, f"{self._folder}/{name}/{_COMPLETE_MARKER}"
        )
