"""Heuristic baselines that require no training. A fitted model must outperform them to be worth keeping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASELINES = ("eps", "rev", "flat")

# Predicted gap per unit of surprise for each baseline.
_GAP_PER_SURPRISE = {"eps": 0.1, "rev": 0.5, "flat": 0.0}


def baseline_probability(name: str) -> Column:
    """Return the probability of an upward gap by mapping the baseline's clipped surprise linearly to [0, 1]."""
    return 0.5 + _surprise(name) / 4


def score_with_baselines(events: DataFrame) -> DataFrame:
    """Return one row per event and baseline ``model``, with ``prob_up`` and ``expected_ret``."""
    predictions = (
        F.struct(
            F.lit(name).alias("model"),
            baseline_probability(name).alias("prob_up"),
            (_GAP_PER_SURPRISE[name] * _surprise(name)).alias("expected_ret"),
        )
        for name in BASELINES
    )
    return events.select("*", F.inline(F.array(*predictions)))


def _surprise(name: str) -> Column:
    return F.lit(0.0) if name == "flat" else F.col(f"{name}_surprise_pct")
