"""Incremental refreshes and streams match batch results after replays, failures and restarts."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from lendloom.features import delinquency, history
from lendloom.features.cleaning import clean
from lendloom.ml.boosting import BoostingParams, fit_boosted
from lendloom.plans.refresh import LAST_DELIVERY, DelinquencyFeatures, RepaymentFeatures
from lendloom.sources.growing_tables import AppendOnlyTable, KeyedTable
from lendloom.sources.tables import read_table
from lendloom.streaming import applications, histories
from lendloom.streaming.arrivals import read_arrivals
from tests.support import assert_same_table


@pytest.fixture
def read(spark, tiny_folder):
    return lambda table_name: read_table(spark, tiny_folder, table_name)


@pytest.fixture
def run_with_a_crash(spark, tiny_folder, store, tmp_path):
    """Stream a table as three shuffled files, simulating a crash before the second batch commits."""

    def run(table_name, start_stream):
        source = pq.read_table(f"{tiny_folder}/{table_name}.parquet")
        input_dir = tmp_path / "inbox"
        row_indices = np.array_split(
            np.random.default_rng(0).permutation(source.num_rows), 3
        )
        input_dir.mkdir()

        def ingest_files(*file_ids):
            for file_id in file_ids:
                pq.write_table(
                    source.take(row_indices[file_id]), input_dir / f"{file_id}.parquet"
                )
            stream_df = read_arrivals(
                spark, str(input_dir), table_name, files_per_batch=1
            )
            start_stream(stream_df).awaitTermination()

        ingest_files(0, 1)
        (commits_dir,) = Path(store.path("progress")).glob("*/commits")
        for commit_file in ("1", ".1.crc"):
            (commits_dir / commit_file).unlink()
        ingest_files(2)

    return run


def test_repayment_refresh_writes_only_changed_applicants(read, store):
    payments = read("installments_payments")
    features = RepaymentFeatures(store)
    recent_df = payments.filter("days_instalment >= -60")
    features.apply(payments.exceptAll(recent_df), 0)
    features.apply(recent_df, 1)
    features.apply(recent_df, 1)

    assert features.totals.deliveries() == [0, 1]
    changed_keys_df = store.read_table(features.totals.name).select("sk_id_curr")
    assert_same_table(changed_keys_df, recent_df.select("sk_id_curr").distinct())
    assert_same_table(
        features.read().drop(LAST_DELIVERY), history.installment_features(payments)
    )


def test_bureau_refresh_recovers_from_failure_between_table_writes(
    read, store, monkeypatch
):
    bureau = read("bureau")
    balances = read("bureau_balance")
    features = DelinquencyFeatures(store)
    features.apply(balances.filter("months_balance < -3"), bureau, 0)
    snapshot = features.read().toArrow()

    recent_df = balances.filter("months_balance >= -3")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("lendloom.plans.refresh.roll_up", lambda *_: 1 / 0)
        features.apply(recent_df, bureau, 1)
    assert_same_table(features.read(), snapshot)

    features.apply(recent_df, bureau, 1)
    features.apply(recent_df, bureau, 1)
    features.apply(recent_df.limit(0), bureau, 2)
    refreshed_df = features.read().drop(LAST_DELIVERY)
    expected = history.build_bureau_features(
        delinquency.with_delinquency_profile(bureau, balances)
    )
    assert_same_table(refreshed_df, expected.select(refreshed_df.columns))


def test_streamed_repayment_features_match_batch(read, store, run_with_a_crash):
    table = KeyedTable(store, "features", "sk_id_curr")
    run_with_a_crash(
        "installments_payments",
        lambda df: histories.stream_repayment_features(df, table),
    )
    assert_same_table(
        table.read(), history.installment_features(read("installments_payments"))
    )


def test_streamed_delinquency_profiles_match_batch(read, store, run_with_a_crash):
    table = KeyedTable(store, "profiles", "sk_id_bureau")
    bureau = read("bureau")
    run_with_a_crash(
        "bureau_balance",
        lambda df: histories.stream_delinquency_profiles(df, bureau, table),
    )
    expected = delinquency.build_delinquency_profile(read("bureau_balance"))
    expected = expected.join(bureau, "sk_id_bureau", "left").select(
        table.read().columns
    )
    assert_same_table(table.read(), expected)


def test_streamed_applications_are_appended_exactly_once(read, store, run_with_a_crash):
    table = AppendOnlyTable(store, "enriched")
    features_df = history.build_bureau_features(read("bureau"))
    run_with_a_crash(
        "application_test",
        lambda df: applications.stream_enriched_applications(df, features_df, table),
    )
    expected = clean(read("application_test")).join(features_df, "sk_id_curr", "left")
    assert_same_table(table.read().select(expected.columns), expected)


def test_streaming_scoring_matches_batch_and_rejects_model_change(
    read, store, run_with_a_crash
):
    model = fit_boosted(
        clean(read("application_train")), BoostingParams(2, num_leaves=4)
    )
    store.write_model("model", model)
    path = store.latest("model").path
    run_with_a_crash(
        "application_test", lambda df: applications.stream_scores(df, path, store)
    )

    expected = model.transform(clean(read("application_test")))
    expected = expected.selectExpr("sk_id_curr", "score", "2 AS trees")
    assert_same_table(applications.read_streamed_scores(store), expected)
    with pytest.raises(ValueError, match="other settings"):
        applications.stream_scores(read("application_test"), "another/model", store)
