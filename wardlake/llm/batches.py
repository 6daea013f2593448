"""Helpers for the Arrow batches that tasks work on."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive ranges whose ``sizes`` add up to at most ``limit``; a larger item stands alone."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(
                np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
            ),
        )
        yield slice(start, stop)
        start = stop


def iter_text_batches(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """``texts`` in order, with null as empty, a few whole texts at a time."""
    texts = texts.fill_null("")
    for part in batch_slices(pc.binary_length(texts).to_numpy(), max_bytes):
        yield texts[part]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these ``lengths`` start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concatenated_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def unpack_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all ``lists`` in one array, and the length of each list."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(
        pc.list_value_length(lists).fill_null(0)
    )


def pack_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """The reverse of `unpack_lists`."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
