"""NumPy helpers for sorted keys, run-length encoding and integer compression."""

import numpy as np
import pyarrow as pa
import zstandard


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a sorted array."""
    is_run_start = np.ones(len(sorted_values), dtype=bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def run_lengths(sorted_values: np.ndarray) -> np.ndarray:
    """Return the length of each run of equal values in a sorted array."""
    return np.diff(run_starts(sorted_values), append=len(sorted_values))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is much faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: int
) -> np.ndarray:
    """Look up each query key in the sorted ``keys`` and return its value, or ``default``."""
    if not len(keys):
        return np.full(len(query_keys), default, dtype=values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's run index, given the run lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its run, given the run lengths."""
    offsets = run_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def list_scalar_to_numpy(array: pa.ListScalar) -> np.ndarray:
    """Convert an Arrow list scalar to a NumPy array."""
    return array.values.to_numpy()


def pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 64-bit integers, so unused high bytes take almost no space."""
    byte_planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(byte_planes.tobytes(), 1)


def unpack(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    """Decompress an array encoded by ``pack``."""
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return (
        np.ascontiguousarray(byte_planes.T)
        .view("<u8")
        .ravel()
        .astype(dtype, copy=False)
    )
