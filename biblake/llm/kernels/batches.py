"""Rebatch a task's Arrow input so that memory usage does not grow with input size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from biblake.llm.kernels.arrays import chunk_by_size, find_runs

TEXT_CHUNK_BYTES = 1 << 20


def chunk_texts(
    texts: pa.Array, target_bytes: int = TEXT_CHUNK_BYTES
) -> Iterator[slice]:
    """Return row slices of about ``target_bytes`` each, without splitting any text."""
    return chunk_by_size(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy(), target_bytes
    )


def column_to_numpy(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """Convert a column that has no nulls to a NumPy array."""
    return batch[column].to_numpy(zero_copy_only=False)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``keys`` to about ``target_rows`` each, keeping equal keys together."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        starts, lengths = find_runs(*(column_to_numpy(pending, key) for key in keys))
        boundaries = [
            int(starts[chunk.start]) for chunk in chunk_by_size(lengths, target_rows)
        ] or [0]
        for start, end in zip(boundaries, boundaries[1:]):
            yield pending[start:end]
        pending = pending[boundaries[-1] :]
    if pending:
        yield pending
