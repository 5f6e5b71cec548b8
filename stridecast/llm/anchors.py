"""Content-defined segments of a text, for finding passages that recur anywhere.

Every window of a given length holds many short strings; the one with the smallest
hash is its anchor. Equal windows have equal anchors at equal places, so windows need
to be compared only where their anchors agree. Neighbouring windows mostly share one
anchor and make up a segment.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BASE = 0x5851F42D4C957F2D
BASE_INVERSE = pow(BASE, -1, 2 ** 64)
# Texts are worked through in pieces of this many bytes, so that a place fits the
# low bits of a hash and a long text doesn't fill memory.
PIECE = 1 << 17
PLACE = np.uint64(PIECE * 2 - 1)
_powers = np.ones((2, 0), np.uint64)


@dataclass
class Segments:
    anchor: np.ndarray   # hash of the anchor
    start: np.ndarray    # first window
    windows: np.ndarray  # number of windows
    content: np.ndarray  # hash of all bytes of these windows


def powers(size: int) -> np.ndarray:
    """Powers of the base and of its inverse, modulo 2**64."""
    global _powers
    if _powers.shape[1] < size:
        room = max(size, 2 * _powers.shape[1], 1 << 14)
        factors = np.repeat(np.array([[BASE], [BASE_INVERSE]], np.uint64), room, axis=1)
        factors[:, 0] = 1
        _powers = np.cumprod(factors, axis=1, dtype=np.uint64)
    return _powers


def scrambled(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(32))


class RollingHash:
    """Hashes of any substring of one piece of text, equal for equal substrings."""

    def __init__(self, data: np.ndarray):
        forward = powers(len(data) + 1)[0]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * forward[:len(data)], out=self.sums[1:])

    def all(self, length: int) -> np.ndarray:
        """Hash of every substring of that length."""
        many = len(self.sums) - length
        return scrambled((self.sums[length:] - self.sums[:many]) * powers(many)[1][:many])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return scrambled((self.sums[end] - self.sums[start]) * powers(len(self.sums))[1][start])


def segments(data: bytes, window: int, anchor: int) -> Segments:
    """Segments of a text; every window of ``window`` bytes belongs to exactly one."""
    raw = np.frombuffer(data, np.uint8)
    parts = [_piece(raw[at:at + PIECE + window - 1], at, window, anchor)
             for at in range(0, max(len(raw) - window + 1, 0), PIECE)]
    if len(parts) == 1:
        return parts[0]
    empty = np.zeros(0, np.int64)
    return Segments(*[np.concatenate([getattr(part, name) for part in parts] or [empty])
                      for name in ("anchor", "start", "windows", "content")])


def _piece(raw: np.ndarray, offset: int, window: int, anchor: int) -> Segments:
    rolling = RollingHash(raw)
    hashes = rolling.all(anchor)
    # Of equal hashes in a window the leftmost is its anchor, so places break ties.
    lowest = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)
    span, width = window - anchor + 1, 1
    while 2 * width <= span:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if span > width:
        lowest = np.minimum(lowest[:len(lowest) - (span - width)], lowest[span - width:])
    place = (lowest & PLACE).astype(np.int64)
    start = np.concatenate([[0], np.flatnonzero(place[1:] != place[:-1]) + 1])
    windows = np.diff(np.append(start, len(place)))
    return Segments(hashes[place[start]].view(np.int64), start + offset, windows,
                    rolling.of(start, start + windows + window - 1).view(np.int64))
