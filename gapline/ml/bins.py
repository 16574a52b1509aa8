"""Bin features and pack the indices into one binary value per event. ``bin_edges`` holds each feature's edges."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

from gapline.ml.preprocess import FEATURES_COL


def pack_bins(bin_edges: list[list[float]]) -> Column:
    """Return a binary column with the packed bin indices of the feature vector."""

    def pack(vectors: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in to_bins(vectors, bin_edges)], pa.binary()
        )

    return F.arrow_udf(pack, "binary")(vector_to_array(FEATURES_COL))


def to_bins(vectors: pa.Array, bin_edges: list[list[float]]) -> np.ndarray:
    """Convert each vector to a row of bin indices. A value equal to an edge falls in the lower bin."""
    values = vectors.flatten().to_numpy().reshape(-1, len(bin_edges))
    return np.column_stack(
        [
            np.searchsorted(*pair).astype(_bin_dtype(bin_edges))
            for pair in zip(bin_edges, values.T)
        ]
    )


def unpack_bins(packed: Iterable[bytes], bin_edges: list[list[float]]) -> np.ndarray:
    """Unpack each value produced by ``pack_bins`` into a row of bin indices."""
    return np.frombuffer(b"".join(packed), _bin_dtype(bin_edges)).reshape(
        -1, len(bin_edges)
    )


def _bin_dtype(bin_edges: list[list[float]]) -> np.dtype:
    return np.min_scalar_type(max(map(len, bin_edges)))
