"""Compact, near-entropy encoding of integer arrays to reduce shuffle size."""

import struct

import numpy as np
import pyarrow as pa

# Header formats: (value count, byte width) and (first key, number of low bits dropped).
_SIZES, _ORIGIN = "<IB", "<QB"
# Below this many values, the compression header outweighs the savings.
_MIN_COMPRESS_SIZE = 128


def pack(values: np.ndarray) -> bytes:
    """Encode non-negative integers as byte planes (byte stream split), compressing each plane if large enough."""
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    planes = [
        plane.tobytes()
        for plane in values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]
    ]
    if len(values) >= _MIN_COMPRESS_SIZE:
        planes = [pa.compress(plane, "zstd", asbytes=True) for plane in planes]
    return b"".join([struct.pack(_SIZES, len(values), width), *planes])


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of `pack` into unsigned 64-bit integers."""
    (count, width), planes = (
        struct.unpack_from(_SIZES, packed),
        packed[struct.calcsize(_SIZES) :],
    )
    if width and count >= _MIN_COMPRESS_SIZE:
        planes = pa.decompress(planes, count * width, "zstd")
    values = np.zeros((count, 8), np.uint8)
    for byte_index, plane in enumerate(
        np.frombuffer(planes, np.uint8).reshape(width, count)
    ):
        values[:, byte_index] = plane
    return values.view("<u8").ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Delta-encode a non-empty array of sorted keys, dropping the trailing zero bits common to all of them."""
    used_bits = int(np.bitwise_or.reduce(keys)) | 1 << 63
    shift = (used_bits & -used_bits).bit_length() - 1
    return struct.pack(_ORIGIN, keys[0], shift) + pack(np.diff(keys) >> shift)


def unpack_keys(packed: bytes) -> np.ndarray:
    """Decode the output of `pack_keys` into the original keys."""
    first_key, shift = struct.unpack_from(_ORIGIN, packed)
    return np.cumsum(
        np.append(
            np.uint64(first_key), unpack(packed[struct.calcsize(_ORIGIN) :]) << shift
        )
    )
