"""Chunking and batching helpers for processing text, row iterators and sorted arrays incrementally within a task."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np

Item = TypeVar("Item")

CHUNK_BYTES = 2**20


def split_into_chunks(
    text: bytes, boundary: re.Pattern[bytes], n_bytes: int = CHUNK_BYTES
) -> Iterator[bytes]:
    """Yield all of ``text`` in consecutive chunks, splitting at the first ``boundary`` match after every ``n_bytes``."""
    start = 0
    while start < len(text):
        boundary_match = boundary.search(text, start + n_bytes)
        end = boundary_match.end() if boundary_match else len(text)
        yield text[start:end]
        start = end


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Group ``items`` into batches, yielding each as soon as its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
