"""Splitting texts at places that their own content chooses."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vatline.llm.arrays import slices

WINDOW = 32
_GEAR = np.random.default_rng(20250101).integers(0, 2**32, 256, dtype=np.uint32)


def cut_points(data: np.ndarray, offsets: np.ndarray, average_bits: int = 12, longest: int = 1 << 16) -> np.ndarray:
    """Sorted chunk borders of UTF-8 texts laid end to end, every text's start and end among them.

    A border falls where a hash of the 32 bytes before it has `average_bits`
    zero bits, so equal passages are cut alike wherever they stand.  Stretches
    over `longest` bytes without such a place are cut at that length.  Borders
    never split a character.
    """
    rolling = _GEAR[data]
    step = 1
    while step < WINDOW:
        rolling[step:] += rolling[:-step] << np.uint32(step)
        step *= 2
    cuts = np.flatnonzero(rolling[:-1] >> np.uint32(32 - average_bits) == 0) + 1 if len(data) else np.empty(0, np.int64)
    # The first window of a text would still see the text before it.
    text = np.searchsorted(offsets, cuts, side="right") - 1
    cuts = cuts[cuts - offsets[text] >= WINDOW]
    cuts = np.union1d(cuts, offsets)
    gaps = np.diff(cuts)
    forced = [np.arange(cuts[k] + longest, cuts[k + 1], longest) for k in np.flatnonzero(gaps > longest)]
    if forced:
        cuts = np.union1d(cuts, np.concatenate(forced))
    inside = cuts < len(data)
    while (split := inside & (np.where(inside, data[np.minimum(cuts, len(data) - 1)], 0) & 0xC0 == 0x80)).any():
        cuts[split] -= 1
    return np.unique(cuts)


def chunk_lists(texts: pa.Array, **options: int) -> Iterator[pa.Array]:
    """Each text as the list of its chunks (an empty text has none), a bounded slice of texts at a time."""
    for data, offsets, _ in slices(texts):
        cuts = cut_points(data, offsets, **options) if len(data) else np.zeros(1, np.int64)
        chunks = pa.Array.from_buffers(pa.string(), len(cuts) - 1,
                                       [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)])
        yield pa.ListArray.from_arrays(pa.array(np.searchsorted(cuts, offsets).astype(np.int32)), chunks)


def add_chunks(batches: Iterator[pa.RecordBatch], column: str, **options: int) -> Iterator[pa.RecordBatch]:
    """Replace a text column by its chunk lists."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        row = 0
        for lists in chunk_lists(pc.fill_null(batch.column(at), ""), **options):
            part = batch.slice(row, len(lists))
            row += len(lists)
            yield part.set_column(at, pa.field(column, lists.type), lists)
