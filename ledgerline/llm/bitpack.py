"""Fixed-width packing of token ids: ``width`` bits each, lowest bit first."""

from __future__ import annotations

import numpy as np


def id_width(vocab_size: int) -> int:
    """The fewest bits that hold every id below ``vocab_size``."""
    return max(1, (vocab_size - 1).bit_length())


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = (ids[:, None].astype("u4") >> np.arange(width, dtype="u4")) & 1
    return np.packbits(bits.astype("u1"), bitorder="little").tobytes()


def unpack_ids(data: bytes, width: int, start: int, count: int) -> np.ndarray:
    """Ids ``start`` to ``start + count`` of a packed block, touching only
    the bytes that hold them."""
    if width in (8, 16, 32):
        return np.frombuffer(data, f"<u{width // 8}", count, start * width // 8).astype("<u4")
    first, skip = divmod(start * width, 8)
    part = np.frombuffer(data, "u1", (skip + count * width + 7) // 8, first)
    bits = np.unpackbits(part, bitorder="little")[skip : skip + count * width]
    return bits.reshape(count, width) @ (np.uint32(1) << np.arange(width, dtype="<u4"))
