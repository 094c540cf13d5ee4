"""Arrow batches cut by the size of their texts, so that memory does not follow text length."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def by_text_size(batches: Iterable[pa.RecordBatch], column: str = "text",
                 limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``limit`` bytes (or list elements) of ``column``, one row at least."""
    for batch in batches:
        measure = pc.list_value_length if pa.types.is_list(batch[column].type) else pc.binary_length
        sizes = pc.fill_null(measure(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // limit
        starts = np.flatnonzero(np.insert(part[1:] != part[:-1], 0, True)) if len(part) else np.zeros(0, int)
        for a, b in zip(starts, np.append(starts[1:], len(part))):
            yield batch.slice(a, b - a)
