"""Error analysis job: identify misclassified applicants and profile how they differ."""

from pyspark.sql import DataFrame

from lendloom.columns import APPLICANT_ID, NON_FEATURE_COLUMNS, TARGET
from lendloom.functions.sql import quote, string_array
from lendloom.ml.boosting import BoostingParams
from lendloom.ml.validation import CONCURRENT_FITS, FOLDS, cross_validate
from lendloom.operators import errors
from lendloom.operators.frames import feature_columns, numeric_columns, with_constants
from lendloom.plans.validation import publish_fold_report, publish_importance
from lendloom.runtime import checkpointed, run_concurrently
from lendloom.sources.store import Store


def diagnose_errors(
    cleaned_df: DataFrame,
    store: Store,
    params: BoostingParams = BoostingParams(),
    folds: int = FOLDS,
    threshold: float = 0.5,
    concurrent_fits: int = CONCURRENT_FITS,
) -> DataFrame:
    """Cross-validate, map the top features to ten input columns and profile the errors.

    Publishes ``fold_report``, ``feature_importance``, ``top_features``, ``error_cases``,
    ``error_summary``, ``worst_errors`` and ``error_profile``. Returns ``error_profile``.
    """
    cv_result = cross_validate(cleaned_df, params, folds, concurrent_fits)
    fold_report, importances = run_concurrently(
        store.spark,
        lambda: publish_fold_report(cv_result, store),
        lambda: publish_importance(cv_result.models, store),
    )
    lineage_df = errors.map_features_to_inputs(
        importances, feature_columns(cleaned_df, NON_FEATURE_COLUMNS)
    )
    top_input_cols = [
        name
        for _, name in sorted(lineage_df.select("position", "column_name").collect())
    ]

    inputs_df = cleaned_df.select(APPLICANT_ID, *map(quote, top_input_cols))
    error_groups_df = errors.with_error_groups(cv_result.scores, TARGET, threshold)
    predictions_df = checkpointed(error_groups_df.join(inputs_df, APPLICANT_ID))
    profile_df, *_ = run_concurrently(
        store.spark,
        lambda: errors.error_profile(
            predictions_df, numeric_columns(inputs_df, NON_FEATURE_COLUMNS)
        ),
        lambda: store.write_table(
            "error_cases", errors.error_cases(predictions_df, APPLICANT_ID)
        ),
        lambda: store.write_table(
            "worst_errors", errors.worst_errors(predictions_df, APPLICANT_ID)
        ),
        lambda: store.write_report(
            "error_summary", errors.error_summary(predictions_df)
        ),
    )

    group_counts = {
        row.error_group: row.row_count
        for row in store.read_table("error_summary").collect()
    }
    ranked_profile_df = profile_df.selectExpr(
        "column_name",
        f"int(array_position({string_array(top_input_cols)}, column_name)) AS position",
        *profile_df.drop("column_name", "rank").columns,
    )
    report_df = with_constants(
        ranked_profile_df,
        "false_positives bigint, false_negatives bigint, oof_auc double, trees int",
        [
            group_counts["false_positive"],
            group_counts["false_negative"],
            fold_report.oof_auc,
            params.n_estimators,
        ],
    )
    store.write_report("error_profile", report_df)
    return store.read_table("error_profile")
