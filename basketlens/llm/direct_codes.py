"""Directly addressable codes: small integers in variable length, with
random access.

A value is cut into bytes.  Level 0 holds everyone's lowest byte and, as a
bitmap, who continues; level 1 holds the next byte of those that do, and so
on.  A value's place in the next level is the number of continuing values
before it, which a directory of counts per 512 bits gives in one step.
"""

from __future__ import annotations

import numpy as np

RANK_BITS = 512


def encode(values: np.ndarray) -> list[dict[str, bytes]]:
    """Levels of chunk bytes, continuation bitmap and rank directory."""
    rest, levels = np.asarray(values, np.uint32), []
    while True:
        more = rest > 0xFF
        level = {"chunks": (rest & 0xFF).astype(np.uint8).tobytes(), "more": b"", "ranks": b""}
        levels.append(level)
        if not more.any():
            return levels
        padded = np.zeros(-(-len(more) // RANK_BITS) * RANK_BITS, bool)
        padded[: len(more)] = more
        before = np.cumsum(padded.reshape(-1, RANK_BITS).sum(1)) - padded.reshape(-1, RANK_BITS).sum(1)
        level["more"] = np.packbits(padded, bitorder="little").tobytes()
        level["ranks"] = before.astype("<u4").tobytes()
        rest = rest[more] >> 8


def decode(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All values, as unsigned 32-bit integers."""
    values = np.zeros(0, np.uint32)
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        if level["more"]:
            more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(chunks), bitorder="little").view(bool)
            chunks[more] |= values << 8
        values = chunks
    return values


def value_at(levels: list[dict[str, bytes]], place: int) -> int:
    """One value, read from at most one byte and one rank block per level."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["chunks"][place] << (8 * depth)
        if not level["more"] or not level["more"][place >> 3] >> (place & 7) & 1:
            break
        block = place // RANK_BITS
        start = block * RANK_BITS // 8
        bits = int.from_bytes(level["more"][start : start + RANK_BITS // 8], "little")
        before = int.from_bytes(level["ranks"][4 * block : 4 * block + 4], "little")
        place = before + (bits & ((1 << (place % RANK_BITS)) - 1)).bit_count()
    return value
