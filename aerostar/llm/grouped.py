"""Walk through sorted rows group by group inside one task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[np.ndarray, pa.Table]]:
    """Each group's key values and rows, for rows sorted by ``keys`` (integers). Groups of one row are left out."""
    held: pa.Table | None = None
    for batch in chain(batches, [None]):
        parts = [t for t in (held, batch and pa.Table.from_batches([batch])) if t is not None]
        if not parts or not sum(t.num_rows for t in parts):
            continue
        table = pa.concat_tables(parts).combine_chunks()
        values = np.stack([table[c].to_numpy() for c in keys])
        edges = np.concatenate([[0], np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1, [table.num_rows]])
        whole = len(edges) - (1 if batch is None else 2)  # the last group may go on in the next batch
        for a, b in zip(edges[:whole], edges[1:whole + 1]):
            if b - a > 1:
                yield values[:, a], table.slice(a, b - a)
        held = table.slice(edges[whole])
