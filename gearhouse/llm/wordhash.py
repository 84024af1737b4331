"""Words and shingles of whole texts as 64-bit hashes, computed with numpy over Arrow batches.

A word is a run of bytes that are not ASCII white space, with A-Z in lower case. All work is done
on arrays over many texts at once; a text is never cut, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are taken together up to this many bytes, which bounds the working arrays of a task.
BLOCK_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[48:58] = _LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate(([1], np.full(n - 1, 0x100000001B3)))
                                  .astype(np.uint64))


_POWERS = _powers(64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


#: An odd factor for each place in a shingle.
_PLACES = mix(np.arange(1, 17, dtype=np.uint64)) | np.uint64(1)


@dataclass
class Words:
    """Word hashes of consecutive texts; those of text ``i`` are ``hashes[first[i]:first[i+1]]``."""

    hashes: np.ndarray
    first: np.ndarray

    def owner(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), ends


def _hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each byte run; ``data`` outside the runs doesn't count."""
    global _POWERS
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    if lengths.max() > len(_POWERS):
        _POWERS = _powers(int(lengths.max()) * 2)
    at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    bytes_ = data[at + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)
    return mix(np.add.reduceat(bytes_ * _POWERS[at], np.cumsum(lengths) - lengths)
               + lengths.astype(np.uint64) * _ODD)


def blocks(texts: pa.Array, split_symbols: bool = False) -> Iterator[tuple[int, Words]]:
    """(number of the first text, words) for blocks of whole texts; null counts as empty.

    With ``split_symbols``, runs of letters and digits are told from runs of ASCII symbols, so
    ``word***`` is two words, and accented Latin capitals are put in lower case too.
    """
    data, ends = _buffers(texts)
    low = 0
    while low < len(texts):
        high = int(np.searchsorted(ends, ends[low] + BLOCK_BYTES, side="right")) - 1
        high = min(max(high, low + 1), len(texts))
        part = _LOWER[data[ends[low]:ends[high]]]
        cuts = ends[low:high + 1] - ends[low]
        kind = (~_SPACE[part]).astype(np.int8)
        if split_symbols:
            kind += _LETTER[part]
            # U+00C0 to U+00DE are C3 80 to C3 9E in UTF-8; all but the times sign have a small form
            after = part[1:]
            after[(part[:-1] == 0xC3) & (after >= 0x80) & (after <= 0x9E) & (after != 0x97)] += 32
        edge = np.ones(len(part) + 1, dtype=bool)
        edge[1:-1] = kind[1:] != kind[:-1]
        edge[cuts] = True
        at = np.flatnonzero(edge)
        runs = kind[at[:-1]] > 0
        starts, stops = at[:-1][runs], at[1:][runs]
        yield low, Words(_hash_runs(part, starts, stops), np.searchsorted(starts, cuts))
        low = high


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words: (hashes sorted within each text, first of each text).

    A text with fewer words has its whole sequence as the one shingle; one without words has none.
    """
    n = len(words.hashes)
    counts = np.diff(words.first)
    padded = np.concatenate((words.hashes, np.zeros(size, np.uint64)))
    combined = np.zeros(n, np.uint64)
    for k in range(size):
        combined += padded[k:n + k] * _PLACES[k]
    combined = mix(combined)
    found, first = [], np.zeros(len(counts) + 1, np.int64)
    for i, (low, count) in enumerate(zip(words.first[:-1], counts)):
        if count >= size:
            own = np.sort(combined[low:low + count - size + 1])
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        else:
            own = mix((words.hashes[low:low + count] * _PLACES[:count]).sum(keepdims=True)
                      + np.uint64(count))[:min(count, 1)]
        found.append(own)
        first[i + 1] = first[i] + len(own)
    return np.concatenate(found), first


def text_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (a row per word) over each text; zeros for a text without words."""
    sums = np.zeros((len(first) - 1, *values.shape[1:]), values.dtype)
    full = np.diff(first) > 0
    if full.any():
        sums[full] = np.add.reduceat(values, first[:-1][full], axis=0)
    return sums
