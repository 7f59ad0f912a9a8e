"""Encode string columns of any cardinality as categorical features with a bounded number of bins.

Tree learners need one bin per value of a categorical feature, but the cardinality of a string
column grows with the data. Every string column is therefore binned the same way: categories are
sorted by their smoothed default rate in the training data and split evenly across the bins, with
one bin per category if there are enough. The learner treats the bins as unordered, and category
names serve only as a tie-breaker.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from lendloom.functions.sql import array, literal, string_array
from lendloom.ml.dictionary import (
    CODE_TABLE_SCHEMA,
    CODES_COLUMN,
    MAX_INLINE_CATEGORIES,
    join_category_codes,
)
from lendloom.operators.frames import aggregate, with_columns
from lendloom.operators.ranking import with_running_sums
from lendloom.runtime import checkpointed
from lendloom.sources import files

# Categories with fewer rows share bin 0, so that trees cannot overfit to individual applicants.
MIN_CATEGORY_ROWS = 3
# Pseudo-count used to shrink each category's rate towards the overall rate.
SMOOTHING_ROWS = 10


@dataclass(frozen=True)
class CategoryBins:
    """A category-to-bin mapping, stored ``inline`` or, if it is large, in a lookup ``table``.

    ``widths`` is the number of bins in use per column.
    """

    widths: dict[str, int]
    inline: dict[str, dict[str, int]] | None = None
    table: DataFrame | None = None

    @classmethod
    def from_counts(
        cls,
        counts: DataFrame,
        text_columns: Sequence[str],
        overall_rate: float,
        bins: int,
        max_inline: int = MAX_INLINE_CATEGORIES,
    ) -> Self:
        """Fit bins from the ``size`` and ``positives`` per ``column_name`` and ``category``."""
        rate = f"(positives + {literal(SMOOTHING_ROWS * overall_rate)}) / (size + {SMOOTHING_ROWS})"
        rates = with_columns(
            counts, {"rate": rate, "common": f"int(size >= {MIN_CATEGORY_ROWS})"}
        )
        collected_rows = rates.orderBy("rate", "category").take(max_inline + 1)
        if len(collected_rows) > max_inline:
            return cls._distributed(rates, text_columns, bins)
        inline = {name: {} for name in text_columns}
        for name, codes in inline.items():
            column_rows = [row for row in collected_rows if row.column_name == name]
            codes |= {row.category: 0 for row in column_rows}
            common = [row.category for row in column_rows if row.common]
            n_bins = min(bins - 1, len(common))
            codes |= {
                category: 1 + i * n_bins // len(common)
                for i, category in enumerate(common)
            }
        return cls(
            {
                name: 1 + max(codes.values(), default=0)
                for name, codes in inline.items()
            },
            inline,
        )

    @classmethod
    def _distributed(
        cls, rates: DataFrame, text_columns: Sequence[str], bins: int
    ) -> Self:
        order_by = ["rate", "category"]
        running_sums = {"place": "common"}
        ranked = with_running_sums(rates, order_by, running_sums, ["column_name"])
        n_bins = f"least({bins - 1}, place_total)"
        code = f"if(common = 0, 0, 1 + (place - 1) * {n_bins} DIV place_total)"
        table = checkpointed(
            ranked.selectExpr("column_name", "category", f"int({code}) AS code")
        )
        widths = aggregate(table, ["column_name"], {"width": "max(code) + 1"}).collect()
        return cls(
            dict.fromkeys(text_columns, 1) | dict(map(tuple, widths)), table=table
        )

    def with_bins(self, df: DataFrame, text_exprs: Mapping[str, str]) -> DataFrame:
        """Add a ``CODES_COLUMN`` array of each expression's bin; null for null or unseen values."""
        if self.inline is None:
            return join_category_codes(df, text_exprs, self.table)

        def build_lookup(codes: Mapping[str, int], expr: str) -> str:
            bins = array(map(str, codes.values()), "int")
            return (
                f"get({bins}, int(array_position({string_array(codes)}, {expr})) - 1)"
            )

        bin_exprs = [
            build_lookup(self.inline[name], expr) for name, expr in text_exprs.items()
        ]
        return with_columns(df, {CODES_COLUMN: array(bin_exprs, "int")})

    def save_state(self, path: str) -> dict[str, Any]:
        """Write the lookup table, if any, under ``path`` and return the remaining state."""
        if self.inline is None:
            self.table.write.parquet(files.join(path, "category_bins"))
        return {"widths": self.widths, "inline": self.inline}

    @classmethod
    def load_state(cls, spark: SparkSession, path: str, state: dict[str, Any]) -> Self:
        """Restore the bins from the table and state saved by ``save_state``."""
        if state["inline"] is not None:
            return cls(**state)
        table = spark.read.schema(CODE_TABLE_SCHEMA).parquet(
            files.join(path, "category_bins")
        )
        return cls(**state, table=table)
