"""Job configuration and defaults."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from typing import Any

DATE_MODES = ("exact", "on_or_before", "nearest")


@dataclass(frozen=True)
class FeatureConfig:
    """Symmetric clipping bounds and the ``daily_prices`` column used as the close price."""

    surprise_clip: float = 2.0
    volume_change_clip: float = 3.0
    interaction_clip: float = 6.0
    target_clip: float = 0.5
    close_column: str = "close"


@dataclass(frozen=True)
class RequestConfig:
    """The history window for a scoring request and how its date resolves to a trading day."""

    lookback_days: int = 450
    lookahead_days: int = 5
    tolerance_days: int = 10
    date_mode: str = "on_or_before"

    def __post_init__(self) -> None:
        if self.date_mode not in DATE_MODES:
            raise ValueError(
                f"Unknown date mode {self.date_mode!r}; choose from {DATE_MODES}"
            )

    @property
    def window_days(self) -> int:
        """The total length of the request window in days."""
        return self.lookback_days + self.lookahead_days + 1


@dataclass(frozen=True)
class SplitConfig:
    """Fractions of distinct event dates assigned to the training and validation splits."""

    train_fraction: float = 0.6
    validation_fraction: float = 0.2
    min_dates: int = 50

    def __post_init__(self) -> None:
        if (
            not 0
            < self.train_fraction
            < self.train_fraction + self.validation_fraction
            < 1
        ):
            raise ValueError(
                "The train and validation fractions must be positive and sum to less than 1"
            )


@dataclass(frozen=True)
class PreprocessConfig:
    """Feature preprocessing settings.

    ``use_snapshots=False`` excludes the undated fundamentals, which describe a company today
    rather than at the time of a past event. ``exact_quantiles=False`` approximates the bounds and
    medians with single-pass sketches.
    """

    tail_share: float = 0.01
    max_magnitude: float = 1e12
    exact_quantiles: bool = True
    use_snapshots: bool = True


@dataclass(frozen=True)
class ModelConfig:
    """Hyperparameters of the six candidate models.

    ``forest_inputs`` is MLlib's feature subset strategy: the number of features considered at each node. The
    ``*_bins`` fields cap the candidate split thresholds per feature. Each process holds at most
    ``forest_nodes_in_memory`` forest nodes (about 300 bytes each) at once, or one tree if that is larger.
    """

    seed: int = 42
    logistic_penalty: float = 1.0
    logistic_max_iterations: int = 4000
    ridge_penalty: float = 10.0
    learning_rate: float = 0.05
    boosting_bins: int = 255
    boosting_depth: int = 6
    boosting_min_leaf: int = 20
    direction_rounds: int = 300
    gap_rounds: int = 500
    holdout_share: float = 0.1
    patience: int = 10
    min_improvement: float = 1e-7
    direction_trees: int = 600
    gap_trees: int = 800
    forest_inputs: str = "sqrt"
    forest_bins: int = 32
    forest_min_leaf: int = 10
    forest_nodes_in_memory: int = 500_000


@dataclass(frozen=True)
class TuningConfig:
    """Parameter grid for the ridge model: per-tail winsorization percentages and regularization penalties."""

    clamp_percents: tuple[int, ...] = (0, 1, 5)
    ridge_penalties: tuple[float, ...] = (1, 10, 100, 1000)

    def __post_init__(self) -> None:
        if not self.clamp_percents or not self.ridge_penalties:
            raise ValueError("The grid needs at least one percentage and one penalty")


@dataclass(frozen=True)
class StrategyConfig:
    """Long/flat strategy settings: candidate probability thresholds (may be empty) and cost per trade."""

    thresholds: tuple[float, ...] = (0.45, 0.5, 0.55, 0.6)
    cost_bps: float = 10.0
    periods_per_year: int = 252


@dataclass(frozen=True)
class Config:
    """Top-level configuration. It is saved with the models so that scoring builds the same features as training."""

    features: FeatureConfig = FeatureConfig()
    requests: RequestConfig = RequestConfig()
    split: SplitConfig = SplitConfig()
    preprocess: PreprocessConfig = PreprocessConfig()
    models: ModelConfig = ModelConfig()
    strategy: StrategyConfig = StrategyConfig()
    tuning: TuningConfig = TuningConfig()

    @classmethod
    def from_dict(cls, sections: Mapping[str, Mapping[str, Any]]) -> Config:
        """Build a config by overriding the defaults with parsed JSON, such as ``{"split": {"min_dates": 100}}``."""
        defaults = {section.name: section.default for section in fields(cls)}
        if unknown := sections.keys() - defaults.keys():
            raise ValueError(f"Unknown configuration sections: {sorted(unknown)}")
        return cls(
            **{
                name: replace(defaults[name], **_lists_to_tuples(values))
                for name, values in sections.items()
            }
        )


def _lists_to_tuples(values: Mapping[str, Any]) -> dict[str, Any]:
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in values.items()
    }
