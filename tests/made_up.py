"""Generators for synthetic and deliberately corrupted test data."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from lendloom.sources.schemas import APPLICATION_TABLES, HISTORY_TABLES

_PROTECTED_COLUMNS = (
    "sk_id_curr",
    "sk_id_bureau",
    "sk_id_prev",
    "target",
    "months_balance",
)
_UNIQUE_KEY_TABLES = (*APPLICATION_TABLES, "bureau", "previous_application")
_EDGE_CASE_VALUES = {
    pa.float64(): [None, np.nan, np.inf, -np.inf, 0.0],
    pa.string(): [
        None,
        "",
        "NA",
        "XNA",
        " Active",
        "it's `odd`.${x}\\",
        'a,"b"\r\nc',
        "Ünï-𝒳",
    ],
}


def write_dirty_skewed_copy(source_dir: str, target_dir: Path) -> str:
    """Copy the tables, injecting edge-case values, key skew and duplicate rows.

    Every unprotected column gets edge-case values. In history tables with ``sk_id_curr``, a third
    of the rows are assigned to one hot key. Only tables without a unique key get duplicates.
    """
    rng = np.random.default_rng(7)
    hot_key = pq.read_table(f"{source_dir}/application_train.parquet")["sk_id_curr"][
        0
    ].as_py()
    for table_name in (*APPLICATION_TABLES, *HISTORY_TABLES):
        source_table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        columns = source_table.to_pydict()
        num_rows = source_table.num_rows
        for field in source_table.schema:
            edge_values = _EDGE_CASE_VALUES.get(field.type, [None])
            if field.name not in _PROTECTED_COLUMNS:
                for row_index in rng.choice(num_rows, num_rows // 20):
                    columns[field.name][row_index] = edge_values[
                        rng.integers(len(edge_values))
                    ]
        if table_name in HISTORY_TABLES and "sk_id_curr" in columns:
            for row_index in rng.choice(num_rows, num_rows // 3, replace=False):
                columns["sk_id_curr"][row_index] = hot_key
        dirty_table = pa.table(columns, source_table.schema)
        if table_name not in _UNIQUE_KEY_TABLES:
            dirty_table = pa.concat_tables(
                [dirty_table, dirty_table.take(rng.choice(num_rows, num_rows // 20))]
            )
        pq.write_table(dirty_table, target_dir / f"{table_name}.parquet")
    return str(target_dir)


def generate_applicants_with_signal(num_rows: int) -> pa.Table:
    """Generate labeled applicants with a known predictive signal.

    Default risk increases with a low external score, the occupation 'diver' and a missing car age.
    """
    rng = np.random.default_rng(11)
    external_score = rng.random(num_rows)
    occupation = rng.choice(["baker", "clerk", "diver", "nurse", None], num_rows)
    car_age_missing = rng.random(num_rows) < 0.012
    log_odds = (
        0.5 - 6 * external_score + 2 * (occupation == "diver") + 8 * car_age_missing
    )
    return pa.table(
        {
            "sk_id_curr": np.arange(num_rows),
            "target": (rng.random(num_rows) < 1 / (1 + np.exp(-log_odds))).astype(
                np.int32
            ),
            "occupation_type": pa.array(occupation, pa.string()),
            "ext_source_2": external_score,
            "own_car_age": pa.array(rng.random(num_rows) * 30, mask=car_age_missing),
            "amt_credit": pa.array(
                rng.lognormal(12, 1, num_rows), mask=rng.random(num_rows) < 0.3
            ),
            "flag_phone": rng.integers(0, 2, num_rows),
            "flag_mobil": np.ones(num_rows),
            "cnt_online_visits": pa.nulls(num_rows, pa.float64()),
        }
    )
