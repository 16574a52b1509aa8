"""Reference implementations of preprocessing and ridge regression in pandas and NumPy, for testing the Spark code."""

from __future__ import annotations

import numpy as np

from gapline.features.names import FEATURES, TARGET


def build_design_matrix(pdf, is_train, features=FEATURES, tail_share=0.01):
    """Build a matrix of an intercept column, winsorized and median-imputed features, and missing-value indicators."""
    raw = pdf[list(features)].astype(float)
    raw = raw.where(raw.abs() <= 1e12)
    winsorized = raw.clip(
        raw[is_train].quantile(tail_share),
        raw[is_train].quantile(1 - tail_share),
        axis=1,
    )
    imputed = winsorized.fillna(winsorized[is_train].median()).loc[
        :, raw[is_train].notna().any()
    ]
    return np.column_stack(
        [np.ones(len(raw)), imputed, raw.isna().loc[:, raw[is_train].isna().any()]]
    )


def solve_ridge(x, y, weights, penalty):
    """Solve weighted ridge regression as an augmented least-squares problem. The intercept is not penalized."""
    design = np.vstack(
        [x * np.sqrt(weights)[:, None], np.sqrt(penalty) * np.eye(x.shape[1])[1:]]
    )
    scale = np.linalg.norm(design, axis=0)
    return (
        np.linalg.lstsq(
            design / scale, np.r_[y * np.sqrt(weights), np.zeros(x.shape[1] - 1)]
        )[0]
        / scale
    )


def predict_exact_ridge(pdf, is_train, features=FEATURES):
    """Fit the default ridge model on the training rows and return predictions for all rows."""
    x = build_design_matrix(pdf, is_train, features)
    return x @ solve_ridge(
        x[is_train], pdf[TARGET][is_train], np.ones(is_train.sum()), 10.0
    )
