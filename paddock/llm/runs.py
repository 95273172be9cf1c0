"""Sorted batches re-cut at the borders of runs of equal keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """The columns of batches sorted by their first column, as arrays, re-cut so that
    no run of one key is split. Columns must be numeric and hold no nulls. Memory
    holds one batch and the longest run."""
    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        columns = tuple(c.to_numpy(zero_copy_only=False) for c in batch.columns)
        if not len(columns[0]):
            continue
        cut = int(np.searchsorted(columns[0], columns[0][-1]))  # where the last key begins
        if cut or (held and held[-1][0][-1] != columns[0][0]):
            yield tuple(np.concatenate(c) for c in zip(*held, tuple(c[:cut] for c in columns)))
            held = []
        held.append(tuple(c[cut:] for c in columns))
    if held:
        yield tuple(np.concatenate(c) for c in zip(*held))


def starts_of(*columns: np.ndarray) -> np.ndarray:
    """True where any column differs from the row before; true for the first row."""
    change = np.zeros(len(columns[0]), bool)
    change[:1] = True
    for column in columns:
        change[1:] |= column[1:] != column[:-1]
    return change


def marking_last(items: Iterator) -> Iterator[tuple[object, bool]]:
    """Each item with whether it is the last one."""
    held = next(items, None)
    while held is not None:
        after = next(items, None)
        yield held, after is None
        held = after
