"""The table specification that configures every generic job for a dump."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.types import IntegerType, StructField, StructType

from tableprep.functions.columns import col
from tableprep.functions.convert import SPARK_TYPES
from tableprep.functions.predicates import Predicate


@dataclass(frozen=True)
class Field:
    """A mapping from a source attribute in the dump to a cleaned column.

    ``type`` is one of bigint, int, string, timestamp and boolean. With ``normalize``, cleaning
    also trims and lower-cases the text.
    """

    attribute: str
    name: str
    type: str
    normalize: bool = False

    def __post_init__(self) -> None:
        if self.type not in SPARK_TYPES:
            raise ValueError(
                f"{self.name}: type must be one of {', '.join(SPARK_TYPES)}"
            )

    @property
    def raw(self) -> str:
        """The column name before cleaning."""
        return "_" + self.attribute.lower()

    @property
    def raw_type(self) -> str:
        """The type before cleaning. Integers are widened so checks can see out-of-range values."""
        return "bigint" if self.type == "int" else self.type


@dataclass(frozen=True)
class Rule:
    """A data quality check on one raw column.

    ``name`` labels a violating row and ``tally`` names the violation count. If ``shown`` lists
    columns, reports include a sample of violating rows with those columns.
    """

    name: str
    column: str
    test: Predicate
    tally: str = ""
    shown: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.tally:
            object.__setattr__(self, "tally", f"{self.name}_rows")

    def broken(self) -> Column:
        """Return a condition that is true for violating rows and false or null otherwise."""
        return self.test(col(self.column))


@dataclass(frozen=True)
class TableSpec:
    """The schema, column roles and data quality rules of a dump.

    Attributes:
        fields: The attributes to keep, in order. Cleaning drops any others.
        key: The intended record key. Uniqueness is never assumed; duplicates are reported.
        label: A free-text field whose cardinality and most frequent values are profiled.
        time: The field whose calendar year partitions the stored table.
        year: The name of the derived partition column.
        rules: The checks that mark a row as invalid.
        headlines: The rules counted in the profile's final summary.
        notices: Warning rules. Cleaning counts and samples violations but keeps the rows.
        categories: Low-cardinality fields, keyed by the name of their distribution in a profile.
        ranges: Fields whose minimum and maximum are profiled.
    """

    fields: tuple[Field, ...]
    key: Field
    label: Field
    time: Field
    year: str
    rules: tuple[Rule, ...] = ()
    headlines: tuple[Rule, ...] = ()
    notices: tuple[Rule, ...] = ()
    categories: Mapping[str, Field] = field(default_factory=dict)
    ranges: tuple[Field, ...] = ()

    @property
    def raw_columns(self) -> list[str]:
        return [f.raw for f in self.fields]

    @property
    def clean_columns(self) -> list[str]:
        return [*(f.name for f in self.fields), self.year]

    @property
    def raw_schema(self) -> StructType:
        return StructType(
            [StructField(f.raw, SPARK_TYPES[f.raw_type]) for f in self.fields]
        )

    @property
    def clean_schema(self) -> StructType:
        schema = StructType(
            [StructField(f.name, SPARK_TYPES[f.type]) for f in self.fields]
        )
        return schema.add(self.year, IntegerType())
