"""Words of many texts at once: hashes and positions from the bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
SMALL_CHUNK_BYTES = 1 << 20  # for work with many numbers for each byte
CHUNK_TEXTS = 1 << 14
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of whole texts as (UTF-8 bytes, where each text ends), up to ``size`` bytes if there are several; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        last = min(last, first + CHUNK_TEXTS)
        yield data[offsets[first] : offsets[last]], offsets[first + 1 : last + 1] - offsets[first]
        first = last


def parts(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """The same texts in runs of about ``size`` bytes, which bounds the memory of work on one batch."""
    run = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)) // size
    cuts = [0, *np.flatnonzero(np.diff(run, prepend=0)).tolist(), len(texts)]
    yield from (texts[a:b] for a, b in zip(cuts, cuts[1:]) if a < b)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """64-bit hashes of the words between ASCII white space, the same in every process."""

    def __init__(self):
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def __call__(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, first byte and end of every word; no word goes past the end of its text.

        The hash is a polynomial of the bytes, taken from running sums over the whole chunk.
        """
        if len(self.powers) < len(data) + 1:
            self.powers = np.cumprod(np.append(np.uint64(1), np.full(len(data), BASE)), dtype=np.uint64)
            self.inverses = np.cumprod(np.append(np.uint64(1), np.full(len(data), INVERSE)), dtype=np.uint64)
        letter = np.zeros(len(data) + 2, dtype=bool)
        letter[1:-1] = ~SPACE[data]
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[ends] = True
        starts = np.flatnonzero(letter[1:] & (~letter[:-1] | cut))
        stops = np.flatnonzero(letter[:-1] & (~letter[1:] | cut))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data + np.uint64(1)) * self.powers[: len(data)], out=sums[1:])
        return mixed((sums[stops] - sums[starts]) * self.inverses[starts]), starts, stops


def shingles(hasher: WordHasher, data: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of ``size`` words: text number (in order), hash (48 bits, ascending), and how often each occurs.

    A text of fewer words has one run, of all its words; a text without words has none.
    """
    hashes, starts, _ = hasher(data, ends)
    text = np.searchsorted(ends, starts, side="right").astype(np.uint64)
    total = np.bincount(text.astype(np.int64), minlength=len(ends))
    padded = np.concatenate([hashes, np.zeros(size, dtype=np.uint64)])
    home = np.concatenate([text, np.full(size, len(ends), dtype=np.uint64)])
    runs = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(size):
        inside = home[k : k + len(text)] == text
        runs = runs * BASE + np.where(inside, padded[k : k + len(text)], np.uint64(0))
    place = np.arange(len(text)) - np.repeat(np.cumsum(total) - total, total)
    whole = place <= np.maximum(np.repeat(total, total) - size, 0)
    keys = np.sort((text[whole] << np.uint64(48)) | (mixed(runs[whole]) >> np.uint64(16)))
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    counts = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1), counts
