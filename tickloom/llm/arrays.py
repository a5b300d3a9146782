"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


def batched(values: Iterable, batch_size: int) -> Iterator[list]:
    """Iterate over consecutive lists of ``batch_size`` values; the last may be shorter."""
    values = iter(values)
    return iter(lambda: list(islice(values, batch_size)), [])


def iter_text_slices(
    texts: pa.Array, target_bytes: int, max_rows: int = 4096
) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` to bound memory use, without splitting a text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + target_bytes, side="right"))
            - 1
        )
        stop = min(max(stop_by_size, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def iter_text_chunks(
    batches: Iterable[pa.Array], target_bytes: int
) -> Iterator[pa.Array]:
    """Yield the texts of each batch in the chunks defined by ``iter_text_slices``."""
    for texts in batches:
        for row_slice in iter_text_slices(texts, target_bytes):
            yield texts[row_slice]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def count_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and their counts."""
    sorted_keys = np.sort(keys)
    starts = run_starts(sorted_keys)
    return sorted_keys[starts], np.diff(starts, append=len(sorted_keys))


def merge_key_counts(
    partial_counts: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial (keys, counts) pairs by summing the counts per key."""
    keys, counts = (np.concatenate(arrays) for arrays in zip(*partial_counts))
    order = np.argsort(keys)
    keys = keys[order]
    starts = run_starts(keys)
    return keys[starts], np.add.reduceat(counts[order], starts, dtype=np.int64)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a permutation of uint64 values that mixes all bits."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def to_byte_matrix(values: pa.Array) -> np.ndarray:
    """Convert equal-length binary values to a byte matrix with one row per value."""
    return np.frombuffer(b"".join(values.to_pylist()), np.uint8).reshape(
        len(values), -1
    )


def to_struct_array(**fields) -> pa.StructArray:
    """Combine equal-length named arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
