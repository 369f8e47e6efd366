"""Hash the words and word shingles of many texts at once.

Words are what a space, tab, line feed, vertical tab, form feed or return parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Odd multiplier of the polynomial over word hashes, and two finalising constants.
STEP = np.uint64(0x9E3779B97F4A7C15)
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
# Words are separated by a space, tab, line feed, vertical tab, form feed or return.
SEPARATORS = "[ \\t-\\r]+"


@dataclass(frozen=True)
class Words:
    """The words of many texts, one after the other."""

    bounds: np.ndarray  # where each text's words begin; the last entry is their end
    codes: np.ndarray  # number of each word among the distinct ones
    hashes: np.ndarray  # 64-bit hash of each word
    distinct: list[str]  # the distinct words by number

    def spans(self) -> Iterator[tuple[int, int]]:
        return zip(self.bounds.tolist(), self.bounds[1:].tolist(), strict=False)


def split_words(texts: pa.Array) -> Words:
    """Words of each text; every distinct one is hashed once. Null texts have none."""
    trimmed = pc.ascii_trim_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    split = pc.ascii_split_whitespace(trimmed)
    coded = split.flatten().dictionary_encode()
    # An empty text splits into one empty word, which is none.
    filled = pc.not_equal(trimmed, "").to_numpy(zero_copy_only=False)
    bounds = split.offsets.to_numpy().astype(np.int64)
    if not filled.all():
        keep = np.ones(len(coded), dtype=bool)
        keep[bounds[:-1][~filled]] = False
        coded = coded.filter(pa.array(keep))
        bounds = bounds - np.concatenate([[0], np.cumsum(~filled)])
    words = coded.dictionary.to_pylist()
    known = np.fromiter(
        (xxhash.xxh3_64_intdigest(w.encode("utf-8", "surrogatepass")) for w in words), np.uint64, len(words)
    )
    codes = coded.indices.to_numpy()
    return Words(bounds, codes, known[codes] if len(words) else np.zeros(0, np.uint64), words)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and the bounds of each text's words."""
    words = split_words(texts)
    return words.hashes, words.bounds


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * MIX[0]
    x = (x ^ (x >> np.uint64(27))) * MIX[1]
    return x ^ (x >> np.uint64(31))


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words, in order."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * STEP + hashes[k : k + n]
    return scramble(total)


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """The sorted set of a text's shingles; a shorter text is one shingle."""
    return np.unique(rolling(hashes, min(size, len(hashes)) or 1))
