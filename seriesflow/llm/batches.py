"""Arrow batches of texts in pieces of bounded size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` has about ``max_bytes`` in each, one row at least.

    A worker goes on to other tasks, so what Arrow holds in reserve is given back at the end.
    """
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(False))
        start = 0
        while start < len(batch):
            before = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()
