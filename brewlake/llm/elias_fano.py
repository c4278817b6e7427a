"""Sorted 64-bit numbers in Elias-Fano code, searched in place for many numbers at once.

The low bits of each number are stored as they are. The high bits become a bitmap in
which number ``i`` sets bit ``high + i``, so it takes about two bits a number. The search
finds the numbers with the wanted high bits through the places of every fourth zero
and halves their range until one is left. All parts are flat arrays, so a sequence can
be used straight from a memory-mapped file.
"""

from __future__ import annotations

import numpy as np

_PAD = 8  # bytes after an array from which eight bytes are read at any place
_WINDOW = np.uint64(2**56 - 1)


def encode(numbers: np.ndarray) -> list[np.ndarray]:
    """The parts of distinct, ascending unsigned 64-bit ``numbers``: header, low bits, bitmap and places of zeros."""
    n = len(numbers)
    top = int(numbers[-1]) if n else 0
    width = min(56, max(0, (top // max(n, 1)).bit_length() - 1))
    low = np.zeros(n * width // 8 + 1 + _PAD, np.uint8)
    if width:
        places = np.arange(width, dtype=np.uint64)
        packed = np.concatenate([
            np.packbits((numbers[a:a + 65536, None] >> places & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
            for a in range(0, n, 65536)] or [low[:0]])
        low[:len(packed)] = packed
    high = (numbers >> np.uint64(width)).astype(np.int64)
    flags = np.zeros(((int(high[-1]) if n else 0) + n + 4 + 8 * _PAD + 63) // 64 * 64, np.uint8)
    flags[high + np.arange(n)] = 1
    zeros = np.flatnonzero(flags == 0)
    return [np.array([n, width, int(high[-1]) if n else 0], np.int64), low, np.packbits(flags, bitorder="little"), zeros[:(int(high[-1]) if n else 0) + 2:4].copy()]


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place of ``data`` as a number."""
    return np.ndarray((len(data) - _PAD + 1,), np.uint64, data, strides=(1,))


def _zero_at(bitmap: np.ndarray, places: np.ndarray, nth: np.ndarray) -> np.ndarray:
    """Position of the zero with number ``nth`` (from 0)."""
    out, asked, bit, left = np.empty(len(nth), np.int64), np.arange(len(nth)), places[nth >> 2], nth & 3
    words = _words(bitmap)
    while len(asked):
        whole = ~(words[bit >> 3] >> (bit & 7).astype(np.uint64)) & _WINDOW
        bits = whole
        for i in range(3):
            bits = np.where(left > i, bits & (bits - np.uint64(1)), bits)
        there = bits != 0
        out[asked] = bit + np.bitwise_count((bits & (~bits + np.uint64(1))) - np.uint64(1))
        if there.all():
            break
        far = ~there
        asked, bit, left = asked[far], bit[far] + 56, left[far] - np.bitwise_count(whole[far])
    return out


def find(parts: list[np.ndarray], wanted: np.ndarray) -> np.ndarray:
    """The position of each wanted number in the sequence, -1 where it isn't there."""
    (n, width, top), low, bitmap, places = parts
    out = np.full(len(wanted), -1, np.int64)
    if not n or not len(wanted):
        return out
    high = wanted >> np.uint64(width)
    asked = np.flatnonzero(high <= np.uint64(top))
    high, rest = high[asked].astype(np.int64), wanted[asked] & np.uint64((1 << int(width)) - 1)
    bit = np.where(high > 0, _zero_at(bitmap, places, np.maximum(high - 1, 0)) + 1, 0)
    zeros = ~(_words(bitmap)[bit >> 3] >> (bit & 7).astype(np.uint64)) & _WINDOW
    shared = np.bitwise_count((zeros & (~zeros + np.uint64(1))) - np.uint64(1)).astype(np.int64)
    if (many := zeros == 0).any():
        shared[many] = _zero_at(bitmap, places, high[many]) - bit[many]
    start, words, mask = bit - high, _words(low), np.uint64((1 << int(width)) - 1)
    end = start + shared

    def value(at: np.ndarray) -> np.ndarray:
        bit = at * int(width)
        return words[bit >> 3] >> (bit & 7).astype(np.uint64) & mask

    some = start < end
    asked, rest, start, end = asked[some], rest[some], start[some], end[some]
    while len(asked):
        middle = (start + end) >> 1
        now = value(middle)
        same = now == rest
        out[asked[same]] = middle[same]
        after = now < rest
        start, end = np.where(after, middle + 1, start), np.where(after, end, middle)
        open_ = ~same & (start < end)
        asked, rest, start, end = asked[open_], rest[open_], start[open_], end[open_]
    return out
