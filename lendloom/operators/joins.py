"""Left joins that neither drop nor duplicate rows from the left side."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from lendloom.functions.sql import quote
from lendloom.operators.frames import with_columns

MAX_BROADCAST_BYTES = 32 << 20
SALT_BUCKETS = 1024


def join_summaries(
    parent_df: DataFrame, summary_dfs: Iterable[DataFrame], join_key: str
) -> DataFrame:
    """Left join summaries that have one row per key; unmatched parent rows get nulls.

    Both sides are unique by key, so there is no skew, and summaries that come straight from an
    aggregation are already partitioned for the join.
    """
    joined_df = parent_df
    columns = list(parent_df.columns)
    for summary_df in summary_dfs:
        new_columns = [name for name in summary_df.columns if name != join_key]
        if duplicate_columns := sorted(set(new_columns) & set(columns)):
            raise ValueError(
                f"These columns are already attached: {', '.join(duplicate_columns)}"
            )
        joined_df = joined_df.join(summary_df, join_key, "left")
        columns = columns + new_columns
    # Spark moves the join key to the front, so restore the column order if needed.
    return (
        joined_df
        if columns[0] == join_key
        else joined_df.selectExpr(*map(quote, columns))
    )


def join_from_large_table(
    batch_df: DataFrame, large_df: DataFrame, join_key: str
) -> DataFrame:
    """Apply ``join_summaries`` to a batch that is usually much smaller than the joined table.

    Spark cannot broadcast the left side of a left join and would shuffle the whole table. It can
    broadcast the batch's keys, if they are small enough, to prefilter the table with a semi join.
    The key range is pushed down to the scan, enabling data skipping on tables clustered by key.
    """
    min_key, max_key = batch_df.agg(F.min(join_key), F.max(join_key)).first()
    in_range_df = large_df.filter(col(join_key).between(lit(min_key), lit(max_key)))
    return join_summaries(
        batch_df,
        [in_range_df.join(batch_df.select(join_key), join_key, "left_semi")],
        join_key,
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left join a lookup table with one row per key to a DataFrame whose keys may be skewed.

    The lookup table is broadcast if its estimated size is small enough. Otherwise the join is
    salted: the ``spread_by`` expression, which should vary within a key, distributes each key's
    rows across tasks, and a lookup row is replicated only for the salts that occur with its key.
    Streaming input needs no salting because its micro-batch size can be limited.
    """
    lookup_bytes = (
        lookup_df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    )
    if lookup_bytes <= max_broadcast_bytes:
        return df.join(broadcast(lookup_df), join_key, "left")
    if df.isStreaming:
        return df.join(lookup_df, join_key, "left")
    salted_df = with_columns(
        df, {"_salt": f"int(pmod(xxhash64({spread_by}), {SALT_BUCKETS}))"}
    )
    salted_lookup_df = (
        salted_df.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "_salt"], "left").drop("_salt")
