"""Foreign key discovery for tables with no declared keys.

An inverted index maps each value to the columns that contain it (De Marchi, Lopes and Petit,
"Efficient algorithms for mining inclusion dependencies", 2002). Values found in the same set of
columns are then aggregated together, so one scan of each table covers every pair of columns.
"""

from collections.abc import Mapping
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField

from tableprep.functions import text
from tableprep.functions.columns import explode_rows, col
from tableprep.operators.joins import lookup
from tableprep.operators.ordering import top_n_per_group
from tableprep.sources.local import create_local_df
from tableprep.sources.scratch import materialize

_CELL_SCHEMA = "column int, integer bigint, text binary"


def find_inclusion_dependencies(
    tables: Mapping[str, DataFrame], min_share: Fraction = Fraction(9, 10)
) -> DataFrame:
    """Find column pairs where the parent has at least ``min_share`` of the child's distinct values.

    Integers of any width are compared by value and strings exactly, long ones by their SHA-256.
    Nulls and other types are ignored. Each pair reports ``child_values``, the ``orphan_values``
    missing from the parent, the ``orphan_rows`` containing them, ``parent_values``, and
    ``parent_unique`` (true if the parent has no duplicates). Results may include spurious matches.
    """
    if not tables or not 0 < min_share <= 1:
        raise ValueError(
            "there must be a table, and min_share must be above 0 and at most 1"
        )
    eligible_fields = [
        (name, field)
        for name, table in tables.items()
        for field in table.schema
        if isinstance(field.dataType, IntegralType | StringType)
    ]
    cell_dfs = [
        create_local_df(next(iter(tables.values())).sparkSession, [], _CELL_SCHEMA)
    ]
    for name, table in tables.items():
        if table_cells := [
            _encode_cell(i, field)
            for i, (table_name, field) in enumerate(eligible_fields)
            if table_name == name
        ]:
            cell_dfs.append(
                table.select(explode_rows(table_cells)).dropna(
                    "all", subset=["integer", "text"]
                )
            )
    overlap_counts = _count_shared_values(reduce(DataFrame.union, cell_dfs))

    def get_column_total(side: str, metric: str) -> Column:
        """Return a column's total for ``metric``, which equals its overlap with itself."""
        self_overlap = F.when(F.col("child") == F.col("parent"), F.col(metric))
        return F.max(self_overlap).over(Window.partitionBy(side))

    def resolve_names(side: str) -> list[Column]:
        labels = {
            "table": [n for n, _ in eligible_fields],
            "column": [f.name for _, f in eligible_fields],
        }
        name_arrays = {
            kind: F.lit(names).cast("array<string>") for kind, names in labels.items()
        }
        return [
            F.get(names, F.col(side)).alias(f"{side}_{kind}")
            for kind, names in name_arrays.items()
        ]

    pairs = overlap_counts.select(
        *resolve_names("child"),
        *resolve_names("parent"),
        get_column_total("child", "values").alias("child_values"),
        (get_column_total("child", "values") - F.col("values")).alias("orphan_values"),
        (get_column_total("child", "rows") - F.col("rows")).alias("orphan_rows"),
        get_column_total("parent", "values").alias("parent_values"),
        (
            get_column_total("parent", "values") == get_column_total("parent", "rows")
        ).alias("parent_unique"),
    )
    matched_values = F.col("child_values") - F.col("orphan_values")
    is_included = (
        matched_values * min_share.denominator
        >= F.col("child_values") * min_share.numerator
    )
    is_different_column = F.expr(
        "child_table != parent_table OR child_column != parent_column"
    )
    return pairs.filter(is_included & is_different_column)


def infer_foreign_keys(dependencies: DataFrame, min_score: float = 0.75) -> DataFrame:
    """Select the most likely unique parent for each child in :func:`find_inclusion_dependencies`.

    Small integers match any long ID sequence by chance. A real foreign key also covers much of its
    parent and has a similar name, so ``score`` is the geometric mean of ``coverage`` and
    ``name_likeness``, the similarity to the parent column's name with or without its table prefix.
    """
    child_name = F.lower("child_column")

    def compute_similarity(name: Column) -> Column:
        max_length = F.greatest(F.length(child_name), F.length(name), F.lit(1))
        return 1 - F.levenshtein(child_name, F.lower(name)) / max_length

    qualified_name = F.concat_ws("_", "parent_table", "parent_column")
    candidates_df = dependencies.filter("parent_unique").withColumns(
        {
            "coverage": (F.col("child_values") - F.col("orphan_values"))
            / F.col("parent_values"),
            "name_likeness": F.greatest(
                compute_similarity(F.col("parent_column")),
                compute_similarity(qualified_name),
            ),
        }
    )
    scored_df = candidates_df.withColumn(
        "score", F.sqrt(F.col("coverage") * F.col("name_likeness"))
    )
    sort_order = [F.desc("score"), F.col("parent_table"), F.col("parent_column")]
    best_matches = top_n_per_group(
        scored_df, ["child_table", "child_column"], sort_order, 1
    )
    return best_matches.filter(F.col("score") >= min_score).drop(
        "place", "parent_unique"
    )


def find_orphans(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return the rows of ``child`` whose non-null foreign key has no match in ``parent``."""
    parent_keys = materialize(
        parent.select(col(parent_column).alias(column)).distinct()
    )
    orphans_df = lookup(
        child.filter(col(column).isNotNull()), parent_keys, [column], "left_anti"
    )
    return orphans_df.select(*map(col, child.columns))


def _encode_cell(column_id: int, field: StructField) -> dict[str, Column | int]:
    value = col(field.name)
    is_text = isinstance(field.dataType, StringType)
    return {
        "column": column_id,
        "integer": (F.lit(None) if is_text else value).cast("bigint"),
        "text": (text.text_dedup_key(value) if is_text else F.lit(None)).cast("binary"),
    }


def _count_shared_values(cells: DataFrame) -> DataFrame:
    """Count shared ``values`` and matching child ``rows`` per ``child`` and ``parent`` column pair.

    Duplicates are partially aggregated before the first shuffle, so each value collects at most
    one row per column.
    """
    value_counts = cells.groupBy("integer", "text", "column").count()
    posting_list = F.sort_array(F.collect_list(F.struct("column", "count"))).alias(
        "holders"
    )
    inverted_index = value_counts.groupBy("integer", "text").agg(posting_list)
    column_set_counts = (
        inverted_index.select(
            F.col("holders.column").alias("parents"), F.inline("holders")
        )
        .groupBy("parents", F.col("column").alias("child"))
        .agg(F.count("*").alias("values"), F.sum("count").alias("rows"))
    )
    pairs = column_set_counts.withColumn("parent", F.explode("parents")).groupBy(
        "child", "parent"
    )
    return pairs.agg(F.sum("values").alias("values"), F.sum("rows").alias("rows"))
