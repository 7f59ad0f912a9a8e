"""Dictionary encoding of the categories seen in training, indexed from 0 in code point order."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from lendloom.functions.sql import array, literal, string_array
from lendloom.operators.frames import aggregate, with_columns, small_frame, to_long
from lendloom.operators.joins import lookup_join
from lendloom.operators.ranking import with_rank
from lendloom.runtime import checkpointed
from lendloom.sources import files

CODES_COLUMN = "_codes"
MAX_INLINE_CATEGORIES = 2048

CODE_TABLE_SCHEMA = "column_name string, category string, code int"


def join_category_codes(
    df: DataFrame, exprs: Mapping[str, str], lookup_df: DataFrame
) -> DataFrame:
    """Add the ``CODES_COLUMN`` array by joining a (``column_name``, ``category``, ``code``) table."""
    code_cols = [f"_code_{i}" for i in range(len(exprs))]
    for code_col, (name, expr) in zip(code_cols, exprs.items()):
        entries_df = lookup_df.filter(f"column_name = {literal(name)}")
        df = lookup_join(
            with_columns(df, {"_category": expr}),
            entries_df.selectExpr("category AS _category", f"code AS {code_col}"),
            "_category",
            spread_by="*",
        ).drop("_category")
    return with_columns(df, {CODES_COLUMN: array(code_cols, "int")}).drop(*code_cols)


def count_categories(
    df: DataFrame, exprs: Mapping[str, str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rows as ``size`` per group, named string expression and non-null ``category``."""
    long_df = to_long(df, group_cols, exprs, "column_name", "string").filter(
        "value IS NOT NULL"
    )
    keys = [*group_cols, "column_name", "category"]
    return aggregate(
        long_df.withColumnRenamed("value", "category"), keys, {"size": "count(1)"}
    )


@dataclass(frozen=True)
class CategoryDictionary:
    """Sorted categories per column.

    Small dictionaries, the usual case, are stored in ``inline`` and applied as a projection. Larger
    ones stay distributed in ``table`` and are applied with joins.

    Attributes:
        sizes: The number of categories in each column.
        modes: Each column's most frequent category, or None if it has no categories. Ties go to
            the first in sort order.
    """

    sizes: dict[str, int]
    modes: dict[str, str | None]
    inline: dict[str, list[str]] | None = None
    table: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        exprs: Mapping[str, str],
        max_inline: int = MAX_INLINE_CATEGORIES,
    ) -> Self:
        """Build a dictionary from the distinct non-null values of each named string expression."""
        if not exprs:
            return cls({}, {}, inline={})
        return cls.from_counts(count_categories(df, exprs), list(exprs), max_inline)

    @classmethod
    def from_counts(
        cls,
        counts_df: DataFrame,
        columns: Sequence[str],
        max_inline: int = MAX_INLINE_CATEGORIES,
    ) -> Self:
        """Build a dictionary from one row count (``size``) per ``column_name`` and ``category``."""
        counts_df = counts_df.select("column_name", "category", "size")
        first_rows = counts_df.orderBy("category").take(max_inline + 1)
        if len(first_rows) > max_inline:
            return cls._fit_distributed(counts_df, columns)
        by_column = {name: {} for name in columns}
        for name, category, size in first_rows:
            by_column[name][category] = size
        return cls(
            sizes={name: len(counts) for name, counts in by_column.items()},
            modes={
                name: max(counts, key=counts.get, default=None)
                for name, counts in by_column.items()
            },
            inline={name: list(counts) for name, counts in by_column.items()},
        )

    @classmethod
    def _fit_distributed(cls, counts_df: DataFrame, columns: Sequence[str]) -> Self:
        ranked_df = checkpointed(with_rank(counts_df, ["category"], ["column_name"]))
        summary = aggregate(
            ranked_df,
            ["column_name"],
            {"width": "count(1)", "mode": "min_by(category, struct(-size, category))"},
        ).collect()
        return cls(
            sizes=dict.fromkeys(columns, 0)
            | {row.column_name: row.width for row in summary},
            modes=dict.fromkeys(columns)
            | {row.column_name: row.mode for row in summary},
            table=ranked_df.selectExpr(
                "column_name", "category", "int(rank - 1) AS code"
            ),
        )

    def with_codes(self, df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
        """Add ``CODES_COLUMN``, an array of each expression's code (null if null or unseen)."""
        if self.inline is not None:
            code_exprs = [
                f"nullif(array_position({string_array(self.inline[name])}, {expr}), 0) - 1"
                for name, expr in exprs.items()
            ]
            return with_columns(df, {CODES_COLUMN: array(code_exprs, "int")})

        return join_category_codes(df, exprs, self.table)

    def entries(self, spark: SparkSession) -> DataFrame:
        """Return the dictionary as a DataFrame of ``column_name``, ``category`` and ``code``."""
        if self.inline is None:
            return self.table
        rows = [
            (name, category, code)
            for name, categories in self.inline.items()
            for code, category in enumerate(categories)
        ]
        return small_frame(spark, rows, CODE_TABLE_SCHEMA)

    def save_state(self, path: str) -> dict[str, Any]:
        """Write the lookup table, if any, under ``path`` and return the remaining state."""
        if self.inline is None:
            self.table.write.parquet(files.join(path, "categories"))
        return {"sizes": self.sizes, "modes": self.modes, "inline": self.inline}

    @classmethod
    def load_state(cls, spark: SparkSession, path: str, state: dict[str, Any]) -> Self:
        """Restore a dictionary from the files and state produced by ``save_state``."""
        if state["inline"] is not None:
            return cls(**state)
        lookup_df = spark.read.schema(CODE_TABLE_SCHEMA).parquet(
            files.join(path, "categories")
        )
        return cls(**state, table=lookup_df)
