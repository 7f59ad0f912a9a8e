"""Model evaluation with holdout validation and cross-validation."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from lendloom.columns import APPLICANT_ID, SCORE, TARGET
from lendloom.ml.boosting import BoostingParams, PreparedSplit, TrainingTable
from lendloom.ml.model import RiskModel, with_score
from lendloom.operators import metrics
from lendloom.operators.frames import union_all
from lendloom.operators.sampling import SEED, with_folds
from lendloom.runtime import checkpointed, map_concurrently

FOLDS = 5

# Number of fits that run concurrently. Each holds its own binned copy of its training rows.
CONCURRENT_FITS = 5
# Those copies take four bytes per cell and are read for every level of every tree. Above this many
# cells (512 MB) per core, concurrency is reduced to avoid spilling to disk.
MAX_CELLS_PER_CORE = 1 << 27


@dataclass(frozen=True)
class HoldoutResult:
    """A model fitted on the 'train' rows of a split, and its ``score`` for all rows."""

    model: RiskModel
    scores: DataFrame

    @property
    def valid_scores(self) -> DataFrame:
        """The scores for the validation set."""
        return self.scores.filter("split = 'valid'").drop("split")

    def valid_auc(self) -> float | None:
        """Return the exact ROC AUC on the validation set, or None if it has only one class."""
        return metrics.roc_auc(self.valid_scores, TARGET, SCORE).first().roc_auc


def fit_holdout(
    split: DataFrame, fit_fn: Callable[[DataFrame], RiskModel]
) -> HoldoutResult:
    """Fit preprocessing and model on the training rows from ``with_split``, then score all rows."""
    model = fit_fn(split.filter("split = 'train'").drop("split"))
    scores_df = model.transform(split).select(APPLICANT_ID, TARGET, "split", SCORE)
    return HoldoutResult(model, checkpointed(scores_df))


@dataclass(frozen=True)
class FoldReport:
    """Per-fold AUCs, their mean and population standard deviation, and pooled out-of-fold AUC."""

    labelled_rows: int
    fold_aucs: list[float | None]
    mean_auc: float | None
    std_auc: float | None
    oof_auc: float | None


@dataclass(frozen=True)
class CrossValidationResult:
    """Each fold's model, and each applicant's ``fold`` and out-of-fold score ``oof_pred``."""

    models: Sequence[RiskModel]
    scores: DataFrame

    def report(self) -> FoldReport:
        """Compute per-fold and overall AUC metrics."""
        fold_rows = metrics.fold_summary(self.scores, TARGET, "oof_pred").collect()
        auc_by_fold = {row.fold: row.fold_auc for row in fold_rows}
        return FoldReport(
            labelled_rows=sum(row.row_count for row in fold_rows),
            fold_aucs=[
                auc_by_fold.get(fold) for fold in range(1, len(self.models) + 1)
            ],
            mean_auc=fold_rows[0].mean_auc,
            std_auc=fold_rows[0].std_auc,
            oof_auc=fold_rows[0].oof_auc,
        )


@dataclass(frozen=True)
class Folds:
    """Stratified folds with per-fold preprocessing, reusable across parameter sets."""

    prepared: Sequence[PreparedSplit]
    concurrent_fits: int

    @classmethod
    def of(cls, table: TrainingTable, folds: int, concurrent_fits: int) -> Self:
        """Prepare each fold of a table from ``build_fold_table`` without rescanning its rows."""
        spark = table.rows.sparkSession
        prepared_splits = map_concurrently(spark, table.prepare, range(1, folds + 1))
        cells_per_fit = (
            sum(table.counts.rows.values())
            * len(table.layout.names)
            * (folds - 1)
            // folds
        )
        max_fits_in_memory = (
            MAX_CELLS_PER_CORE
            * spark.sparkContext.defaultParallelism
            // max(cells_per_fit, 1)
        )
        return cls(prepared_splits, min(concurrent_fits, max(max_fits_in_memory, 1)))

    def fit(self, params: BoostingParams) -> list[RiskModel]:
        """Fit one model per fold; model ``i`` holds out fold ``i + 1``."""
        spark = self.prepared[0].train.sparkSession
        return map_concurrently(
            spark, lambda fold: fold.fit(params), self.prepared, self.concurrent_fits
        )

    def cross_validate(self, params: BoostingParams) -> CrossValidationResult:
        """Fit one model per fold and compute each applicant's out-of-fold score."""
        models = self.fit(params)
        scores_df = union_all(
            with_score(model.classifier, fold.held_out, "oof_pred").select(
                APPLICANT_ID, TARGET, "fold", "oof_pred"
            )
            for model, fold in zip(models, self.prepared)
        )
        return CrossValidationResult(models, checkpointed(scores_df))


def build_fold_table(
    labelled_df: DataFrame, folds: int = FOLDS, seed: int = SEED
) -> TrainingTable:
    """Pack the features of cleaned, labelled applicants and assign stratified folds."""
    return TrainingTable.of(
        labelled_df, lambda df: with_folds(df, APPLICANT_ID, TARGET, folds, seed)
    )


def prepare_folds(
    labelled_df: DataFrame,
    folds: int = FOLDS,
    seed: int = SEED,
    concurrent_fits: int = CONCURRENT_FITS,
) -> Folds:
    """Prepare cross-validation folds from cleaned, labelled applicants."""
    return Folds.of(build_fold_table(labelled_df, folds, seed), folds, concurrent_fits)


def cross_validate(
    labelled_df: DataFrame,
    params: BoostingParams = BoostingParams(),
    folds: int = FOLDS,
    concurrent_fits: int = CONCURRENT_FITS,
) -> CrossValidationResult:
    """Cross-validate the boosted model, using ``params.seed`` for fold assignment."""
    return prepare_folds(
        labelled_df, folds, params.seed, concurrent_fits
    ).cross_validate(params)
