"""Content-defined positions in texts, by which long equal passages are found without comparing every position.

Among the 128-byte strings inside a window of ``width`` bytes, the one with the
smallest hash is the window's anchor. Equal windows have equal anchors at
the same place, so they only need to be sought among windows with that anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

GRAM = 128
# Bytes hashed at a time; longer texts are cut into overlapping pieces.
PIECE = 1 << 17
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring strings from the hashes of each."""
    out = a * ODD[0]
    out ^= out >> np.uint64(32)
    out += b
    out *= ODD[1]
    out ^= out >> np.uint64(29)
    return out


def gram_hashes(data: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """For each length (a sum of different powers of two from 8 on), the hash of the string of that length at every position."""
    if len(data) < max(lengths):
        return [np.zeros(0, np.uint64) for _ in lengths]
    words = np.lib.stride_tricks.sliding_window_view(data, 8)
    powers = {8: np.ascontiguousarray(words).view("<u8").ravel()}
    size = 8
    while size * 2 <= max(lengths):
        powers[size * 2] = _mix(powers[size][: len(powers[size]) - size], powers[size][size:])
        size *= 2
    found = []
    for length in lengths:
        parts = [1 << b for b in range(length.bit_length() - 1, 2, -1) if length >> b & 1]
        value, at = powers[parts[0]], parts[0]
        for part in parts[1:]:
            more = powers[part][at:]
            n = min(len(value), len(more))
            value, at = _mix(value[:n], more[:n]), at + part
        found.append(value[: len(data) - length + 1])
    return found


def window_anchors(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(anchor, hash): for each window of ``width`` bytes in ``data``, the place and hash of its anchor."""
    (grams,) = gram_hashes(data, (GRAM,))
    if len(data) < width:
        return np.zeros(0, np.int64), grams[:0]
    # The place in the low bits makes the first of equal hashes the anchor.
    low = np.uint64((1 << 22) - 1)
    value = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    size, wanted = 1, width - GRAM + 1
    while size * 2 <= wanted:
        value = np.minimum(value[: len(value) - size], value[size:])
        size *= 2
    n = len(data) - width + 1
    value = np.minimum(value[:n], value[wanted - size : wanted - size + n])
    anchor = (value & low).astype(np.int64)
    return anchor, grams[anchor]


def anchored_runs(texts: list[bytes], width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of neighbouring windows with the same anchor, for whole texts.

    Yields (text number, first window, last window, anchor, anchor hash, data,
    base): places count from the start of the text, and ``data`` holds the
    bytes of the texts at hand, where a place is found at ``base`` + place.
    """
    held: list[tuple[int, int, bytes]] = []
    size = 0

    def work() -> tuple[np.ndarray, ...]:
        data = np.frombuffer(b"".join(part for _, _, part in held), np.uint8)
        lengths = np.array([len(part) for _, _, part in held])
        starts = np.cumsum(lengths) - lengths
        anchor, key = window_anchors(data, width)
        owner = np.repeat(np.arange(len(held)), lengths)[: len(anchor)]
        place = np.arange(len(anchor))
        inside = np.flatnonzero(place + width <= (starts + lengths)[owner])
        anchor, key, owner, place = anchor[inside], key[inside], owner[inside], place[inside]
        new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])]) if len(anchor) else inside
        last = np.r_[new[1:], len(anchor)] - 1
        own = owner[new]
        number, offset = np.array([n for n, _, _ in held]), np.array([o for _, o, _ in held])
        base = (starts - offset)[own]
        return number[own], place[new] - base, place[last] - base, anchor[new] - base, key[new], data, base

    for number, text in enumerate(texts):
        for offset in range(0, max(1, len(text) - width + 1), PIECE):
            part = text[offset : offset + PIECE + width - 1]
            if len(part) >= width:
                held.append((number, offset, part))
                size += len(part)
            if size >= PIECE:
                yield work()
                held, size = [], 0
    if held:
        yield work()
