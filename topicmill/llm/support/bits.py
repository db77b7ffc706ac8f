"""Bit packing for integers and boolean flags."""

import numpy as np

# One unaligned eight-byte read must cover a value that starts at any bit offset within a byte.
MAX_WIDTH = 57


def pack_ints(values: np.ndarray) -> bytes:
    """Bit-pack non-negative integers at the largest value's width, stored in the first byte."""
    width = int(values.max(initial=0)).bit_length()
    if width > MAX_WIDTH:
        raise ValueError(f"cannot pack integers of {width} bits")
    value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    bits = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
    return bytes([width]) + pack_flags(bits) + bytes(8)


def read_ints(packed: bytes | memoryview, indices: np.ndarray) -> np.ndarray:
    """Read the integers at ``indices`` from a ``pack_ints`` buffer without unpacking the rest."""
    width = packed[0]
    int64_view = np.ndarray(len(packed) - 8, "<i8", packed, offset=1, strides=1)
    bit_offsets = indices * width
    return (int64_view[bit_offsets >> 3] >> (bit_offsets & 7)) & ((1 << width) - 1)


def pack_flags(flags: np.ndarray) -> bytes:
    return np.packbits(flags, bitorder="little").tobytes()


def build_bitmap(set_bits: np.ndarray, size: int) -> bytes:
    """Build a bitmap of ``size`` bits with the positions in ``set_bits`` set."""
    flags = np.zeros(size, bool)
    flags[set_bits] = True
    return pack_flags(flags)


def unpack_flags(packed: bytes | memoryview) -> np.ndarray:
    """Unpack all flags, including up to seven trailing False values of padding."""
    return np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little").view(bool)
