"""Walking through a partition that is sorted by a key, whole groups at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, size: int) -> Iterator[pa.Table]:
    """Join the batches of a partition sorted by ``key`` to tables of about ``size`` rows.

    No group of equal keys is divided, so a table is larger where one group is.
    """
    waiting, rows = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        rows += batch.num_rows
        keys = batch[key].to_numpy(zero_copy_only=False)
        changes = np.flatnonzero(keys[1:] != keys[:-1])
        if rows < size or not len(changes):
            continue
        cut = int(changes[-1]) + 1
        yield pa.Table.from_batches([*waiting[:-1], batch.slice(0, cut)])
        waiting, rows = [batch.slice(cut)], batch.num_rows - cut
    if waiting:
        yield pa.Table.from_batches(waiting)


def bounds(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, and the end."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
