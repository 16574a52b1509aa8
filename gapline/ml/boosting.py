"""MLlib gradient-boosted trees with early stopping on a holdout split of the training set.

MLlib's built-in early stopping ends at the first round without improvement, often the second on noisy labels.
To support patience, the model is fitted without it and per-round losses are evaluated afterwards. If the loss
has not plateaued, the model is refitted with more rounds; the fixed seed reproduces the earlier trees.

Refitting repeats work, so it is only practical for small training sets. Larger ones are boosted incrementally
in ``large_boosting``, with the same settings.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapline.config import ModelConfig
from gapline.features.names import DIRECTION, TARGET
from gapline.ml.large_boosting import (
    LargeBoostedPredictor,
    compute_bin_edges,
    boost_until,
)
from gapline.ml.predictor import Predictor
from gapline.ml.training_set import TrainingSet
from gapline.operators.ranks import exact_quantiles
from gapline.operators.reshape import create_small_dataframe
from gapline.session import materialize

BoostedTrees = GBTClassificationModel | GBTRegressionModel

_FIRST_ROUNDS = 32
_SMALL_DATASET_EVENTS = 1_000

# Training sets with more events than this are boosted incrementally.
_MAX_EVENTS_FOR_TRIALS = 5_000

# In every round, each partition shuffles one histogram per node and feature: megabytes, regardless of row count.
# To limit that overhead, the partition cap starts small and grows only with the number of events.
_SMALL_DATASET_PARTITIONS = 3
_EVENTS_PER_PARTITION = 250_000


@dataclass(frozen=True)
class BoostedPredictor:
    """Predictor backed by MLlib gradient-boosted trees. Classifiers predict the probability of class 1."""

    model: BoostedTrees
    name: str = "boosted"

    def predict(self, rows: DataFrame, output: str) -> DataFrame:
        """Add predictions as column ``output``. ``rows`` must contain the feature vector."""
        is_classifier = isinstance(self.model, GBTClassificationModel)
        prediction = (
            vector_to_array(F.col("probability"))[1]
            if is_classifier
            else F.col("prediction")
        )
        return self.model.transform(rows).select(
            *rows.columns, prediction.alias(output)
        )

    def save(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        """Save the model to a new ``folder`` and return the metadata required by ``load``."""
        self.model.write().session(spark).save(folder)
        return {"is_classifier": isinstance(self.model, GBTClassificationModel)}

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, saved: Mapping[str, Any]
    ) -> BoostedPredictor:
        """Load the model from ``folder`` using the metadata returned by ``save``."""
        model_class = (
            GBTClassificationModel if saved["is_classifier"] else GBTRegressionModel
        )
        return cls(model_class.read().session(spark).load(folder))


class LossTrace(NamedTuple):
    """Per-round holdout losses up to the stopping round, a model with at least that many rounds, and its training rows."""

    holdout_losses: list[float]
    model: BoostedTrees | LargeBoostedPredictor
    fitted_rows: DataFrame


def fit_boosted_direction(
    train: TrainingSet, config: ModelConfig = ModelConfig()
) -> Predictor:
    """Fit a boosted direction classifier using log loss, without class weights."""
    return _fit_with_early_stopping(train, DIRECTION, config.direction_rounds, config)


def fit_boosted_gap(
    train: TrainingSet, config: ModelConfig = ModelConfig()
) -> Predictor:
    """Fit a boosted gap regressor using squared error."""
    return _fit_with_early_stopping(train, TARGET, config.gap_rounds, config)


def gap_loss_trace(
    train: TrainingSet, config: ModelConfig = ModelConfig()
) -> DataFrame:
    """Return the boosted gap model's training and holdout MSE per round, with the best round flagged."""
    holdout_losses, model, fitted_rows = trace_with_early_stopping(
        train, TARGET, config.gap_rounds, config
    )
    best_index = holdout_losses.index(min(holdout_losses))
    fit_losses = (
        model.fit_losses
        if isinstance(model, LargeBoostedPredictor)
        else _evaluate_round_losses(model, fitted_rows)
    )
    rounds = enumerate(zip(fit_losses, holdout_losses))
    schema = "round_no int, fit_loss double, holdout_loss double, is_best boolean"
    return create_small_dataframe(
        train.rows.sparkSession,
        [(index + 1, *losses, index == best_index) for index, losses in rounds],
        schema,
    )


def trace_with_early_stopping(
    train: TrainingSet, label: str, max_rounds: int, config: ModelConfig
) -> LossTrace:
    """Boost until the holdout loss first plateaus or ``max_rounds`` is reached, and return the loss trace."""

    def should_stop(losses: Sequence[float]) -> bool:
        return len(losses) >= max_rounds or should_stop_early(losses, config)

    rows = train.shared("large partitions", lambda: _limit_partitions(train))
    is_holdout = train.shared(
        ("held out", config), lambda: is_held_out(train.rows, config)
    )
    fitted_rows = rows.filter(~is_holdout)
    if not (n_fitted := train.shared(("fitted events", config), fitted_rows.count)):
        raise ValueError(
            f"{train.size} train events are too few to hold some out for early stopping"
        )
    if train.size > _MAX_EVENTS_FOR_TRIALS:
        bin_edges = train.shared(
            ("bin edges", config),
            lambda: compute_bin_edges(fitted_rows, n_fitted, config),
        )
        return LossTrace(
            *boost_until(
                should_stop, rows, label, is_holdout, n_fitted, bin_edges, config
            ),
            fitted_rows,
        )
    for n_rounds in _rounds_to_try(train.size, max_rounds):
        model = _fit(fitted_rows, label, n_rounds, config)
        losses = _evaluate_round_losses(model, train.rows.filter(is_holdout))
        stop_round = next(
            (
                end
                for end in range(1, n_rounds + 1)
                if should_stop_early(losses[:end], config)
            ),
            None,
        )
        if stop_round:
            break
    return LossTrace(losses[:stop_round], model, fitted_rows)


def is_held_out(rows: DataFrame, config: ModelConfig) -> Column:
    """Return a predicate for the random holdout split: the fraction of ``rows`` with the lowest seeded key hashes.

    Unlike ``rand``, hashing selects the same rows when a lost partition is recomputed.
    """
    key_hash = F.shiftright(F.xxhash64("symbol", "date", F.lit(config.seed)), 12).cast(
        "double"
    )
    hashes_df = rows.select(F.lit(0).alias("all"), key_hash.alias("draw"))
    return (
        key_hash
        <= exact_quantiles(
            hashes_df, ["all"], "draw", {"limit": config.holdout_share}
        ).first()["limit"]
    )


def should_stop_early(losses: Sequence[float], config: ModelConfig) -> bool:
    """Return whether none of the last ``patience`` losses beat the one preceding them by more than ``min_improvement``."""
    if len(losses) <= config.patience:
        return False
    baseline_loss, *recent_losses = losses[-config.patience - 1 :]
    return min(recent_losses) >= baseline_loss - config.min_improvement


def _limit_partitions(train: TrainingSet) -> DataFrame:
    """Cap the training rows' partition count based on their row count, keeping the partitioning deterministic."""
    max_partitions = max(
        _SMALL_DATASET_PARTITIONS, math.ceil(train.size / _EVENTS_PER_PARTITION)
    )
    if train.rows.rdd.getNumPartitions() <= max_partitions:
        return train.rows
    return materialize(
        train.rows.repartition(max_partitions, "symbol", "date").sortWithinPartitions(
            "symbol", "date"
        )
    )


def _rounds_to_try(n_events: int, max_rounds: int) -> Iterator[int]:
    """Yield doubling round counts ending with ``max_rounds``, skipping any count just below it.

    Larger datasets plateau later and cost more to refit, so the initial count doubles per tenfold increase in events.
    """
    n_rounds = _FIRST_ROUNDS * 2 ** max(
        0, math.ceil(math.log10(n_events / _SMALL_DATASET_EVENTS))
    )
    while 3 * n_rounds < 2 * max_rounds:
        yield n_rounds
        n_rounds *= 2
    yield max_rounds


def _fit_with_early_stopping(
    train: TrainingSet, label: str, max_rounds: int, config: ModelConfig
) -> Predictor:
    holdout_losses, model, _ = trace_with_early_stopping(
        train, label, max_rounds, config
    )
    if isinstance(model, LargeBoostedPredictor):
        return model
    return BoostedPredictor(_truncate_model(model, len(holdout_losses)))


def _truncate_model(model: BoostedTrees, n_rounds: int) -> BoostedTrees:
    """Return a model with only the first ``n_rounds`` trees. MLlib's public constructor has no Python wrapper."""
    java_model = model._java_obj
    trees_and_weights = (
        java_model.trees()[:n_rounds],
        java_model.treeWeights()[:n_rounds],
    )
    return type(model)(
        model._new_java_obj(
            java_model.getClass().getName(), model.uid, *trees_and_weights
        )
    )


def _fit(
    rows: DataFrame, label: str, n_rounds: int, config: ModelConfig
) -> BoostedTrees:
    estimator = (GBTClassifier if label == DIRECTION else GBTRegressor)(
        labelCol=label,
        maxIter=n_rounds,
        stepSize=config.learning_rate,
        maxDepth=config.boosting_depth,
        maxBins=config.boosting_bins,
        minInstancesPerNode=config.boosting_min_leaf,
        seed=config.seed,
    )
    return estimator.fit(rows)


def _evaluate_round_losses(model: BoostedTrees, rows: DataFrame) -> list[float]:
    """Return the mean loss after each round. MLlib reports twice the log loss, so it is halved."""
    if isinstance(model, GBTClassificationModel):
        return [loss / 2 for loss in model.evaluateEachIteration(rows)]
    return list(model.evaluateEachIteration(rows, "squared"))
