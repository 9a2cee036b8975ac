"""Word shingles of whole texts, and sketches of them, in numpy.

Words are runs of anything but ASCII white space, with A to Z in lower case.
A batch of texts is hashed as one array of bytes: with running sums of
byte values times powers of an odd base, the hash of any word is a difference
of two sums, brought back to power 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

PIECE_BYTES = 1 << 20
ROUND_BITS = 48
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray, seed: int) -> np.ndarray:
    """A pseudo-random 64-bit number for each number and seed."""
    x = (x ^ np.uint64(seed * BASE % 2**64)) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, np.uint64(base))]))


BYTE_VALUES = mixed(np.arange(256, dtype=np.uint64), 1)
UP = _powers(BASE, 2 * PIECE_BYTES)
DOWN = _powers(pow(BASE, -1, 2**64), 2 * PIECE_BYTES)


def _pieces(data: bytes) -> Iterator[bytes]:
    """``data`` cut at white space into pieces of about PIECE_BYTES; only a longer word makes a longer piece."""
    at = 0
    while len(data) - at > PIECE_BYTES:
        codes = np.frombuffer(data, np.uint8, offset=at + PIECE_BYTES)
        step = next((i for i in range(0, len(codes), 4096) if SPACES[codes[i : i + 4096]].any()), None)
        if step is None:
            break
        end = at + PIECE_BYTES + step + int(SPACES[codes[step : step + 4096]].argmax())
        yield data[at:end]
        at = end
    yield data[at:]


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of ``data`` and the byte at which it starts."""
    found, starts, offset = [], [], 0
    for piece in _pieces(data):
        codes = np.frombuffer(piece, np.uint8)
        inside = np.concatenate([[False], ~SPACES[codes], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        begin, end = edges[::2], edges[1::2]
        up, down = (UP, DOWN) if len(codes) < len(UP) else (_powers(BASE, len(codes)), _powers(pow(BASE, -1, 2**64), len(codes)))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUES[codes] * up[: len(codes)], dtype=np.uint64)])
        found.append(mixed((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64), 2))
        starts.append(begin + offset)
        offset += len(piece)
    return np.concatenate(found), np.concatenate(starts)


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of all runs of ``words`` words.

    A shorter text is one run; a text without words, or null, has none.
    """
    parts = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
    hashes, starts = word_hashes(b" ".join(parts))
    ends = np.cumsum([len(p) + 1 for p in parts])
    sets, at = [], 0
    for upto in np.searchsorted(starts, ends):
        h, at = hashes[at:upto], upto
        run = np.full(max(len(h) - words + 1, min(len(h), 1)), min(len(h), words), np.uint64)
        for k in range(min(words, len(h))):
            run = mixed(run * np.uint64(3) + h[k : k + len(run)], 3)
        sets.append(np.unique(run))
    return sets


def in_batches(texts: Iterable[str | None], most: int = 4 * PIECE_BYTES, rows: int = 500) -> Iterator[slice]:
    """Slices of ``texts`` with few rows and characters; one long text is a slice of its own."""
    begin = total = i = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if i > begin and (total + n > most or i - begin >= rows):
            yield slice(begin, i)
            begin, total = i, 0
        total += n
    if total or i >= begin:
        yield slice(begin, i + 1)


def sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Fast similarity sketches: ``size`` coordinates for each non-empty set.

    In each round every item hashes to one coordinate and a value there, and
    the smallest value of the earliest round stays. From round ``size`` on all
    items go to the one coordinate of that round, so by the last one every
    coordinate is filled. Two sets agree in a coordinate with a probability of
    their similarity, and the share of such coordinates is concentrated as if
    they were independent.
    """
    out = np.full(len(sets) * size, 2**64 - 1, np.uint64)
    if not sets:
        return out.reshape(0, size)
    items, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for i in range(2 * size):
        h = mixed(items, i + 4)
        place = (h % np.uint64(size)).astype(np.int64) if i < size else i - size
        np.minimum.at(out, owner * size + place, np.uint64(i << ROUND_BITS) | (h >> np.uint64(64 - ROUND_BITS)))
        unfilled = (out.reshape(-1, size) == 2**64 - 1).any(axis=1)[owner]
        items, owner = items[unfilled], owner[unfilled]
        if not len(items):
            break
    return out.reshape(-1, size)
