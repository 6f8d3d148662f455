"""NumPy helpers for ragged arrays, stored as flat values split into segments by ``offsets``."""

import numpy as np
import zstandard


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs over which all of the equal-length ``columns`` are constant."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def previous(values: np.ndarray, offsets: np.ndarray, fill_value: int) -> np.ndarray:
    """Lag each segment by one position, padding with ``fill_value``. Segments must be non-empty."""
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = fill_value
    return shifted


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers for a shuffle, entropy-coding each byte plane separately."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=width * len(values))
    parts = [bytes([width])]
    for byte_index in range(width):
        parts.append(stream.compress(planes[:, byte_index].tobytes()))
        parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def unpack(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view(dtype).ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    """Delta-encode ascending values and compress them with ``pack``."""
    return pack(np.diff(values, prepend=values.dtype.type(0)))


def unpack_sorted(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    return np.cumsum(unpack(packed, dtype))
