"""DuckDB reference SQL for the CSV round trip. Ingested lines are tested against a parser."""

from lendloom.queries.inputs_sql import (
    APPLICATIONS,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    select_list,
)

_NULL_TOKENS = "('', 'NA', 'N/A', 'null', 'None', 'NaN')"
TEXT_COLUMNS_FROM_CSV = select_list(
    f"if({name} IN {_NULL_TOKENS}, NULL, {name}) AS {name}" for name in TEXT_COLUMNS
)
_NUMERIC_COLUMNS_FROM_CSV = select_list(
    f"if(isnan({name}::DOUBLE), NULL, {name}) AS {name}" for name in NUMERIC_COLUMNS
)

CSV_TABLE_ROUND_TRIP = f"SELECT * REPLACE ({TEXT_COLUMNS_FROM_CSV}, {_NUMERIC_COLUMNS_FROM_CSV}) FROM ({APPLICATIONS})"
