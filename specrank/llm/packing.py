"""Pack tokenised documents into sequences of fixed length with little padding.

Documents longer than a sequence are cut into whole sequences and a rest. The
histogram of piece lengths, never more than one row per length, is packed on
the driver: non-negative least squares weighs all combinations of up to three
lengths that fill a sequence, the rounded repeat counts come first, and what
is left is packed greedily, best fit first. Pieces then find their place by
their number among the pieces of their length, in parallel.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from string import punctuation
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specrank.llm.common import smaller_batches, whole_text
from specrank.session import ship_package, stored

if TYPE_CHECKING:
    from tokenizers import Tokenizer

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
# Lengths are told apart in so many steps when combinations are weighed.
STEPS = 128
CACHED_WORDS = 800_000
ROWS_AT_ONCE = 500
# Words given to the tokenizer as one text.
WORDS_TOGETHER = 100

# Separators that pass for white space in Python, not in the tokenizer.
NOT_SPACE = ("\x1c", "\x1d", "\x1e", "\x1f")


def tokenised(tokenizer: Tokenizer, texts: list[str]) -> Iterator[np.ndarray]:
    """The ids of each text, without special tokens."""
    for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False):
        yield np.array(e.ids, dtype="<u4")


class WordIds(dict):
    """Token ids of lower-case words, as little-endian 32-bit bytes.

    The tokenizer never joins what white space separates, so every distinct
    word is tokenised once and texts are put together from their words' ids.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        # Spark runs one task per core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # Lower-case letters have nothing left to normalise.
        self.of_letters = Tokenizer(self.tokenizer.model)
        self.of_letters.pre_tokenizer = self.tokenizer.pre_tokenizer
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        if suffix := self.tokenizer.model.end_of_word_suffix:
            self.closes[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def learn(self, words: Iterable[str]) -> None:
        """Tokenise new words; marks after letters are tokens of their own.

        Words of letters only are tokenised many at once, which costs less than
        one by one, and told apart by the tokens that close a word.
        """
        letters, others, marked = set(), set(), []
        for w in words:
            stem = w.rstrip(punctuation)
            if not stem.isalpha():
                others.add(w)
                continue
            letters.add(stem)
            if len(stem) < len(w):
                marks = w[len(stem) :]
                others.add(marks)
                marked.append((w, stem, marks))
        new = [w for w in letters if w not in self]
        groups = [new[i : i + WORDS_TOGETHER] for i in range(0, len(new), WORDS_TOGETHER)]
        for group, ids in zip(groups, tokenised(self.of_letters, [" ".join(g) for g in groups]), strict=True):
            bounds = [0, *(4 * np.flatnonzero(self.closes[ids]) + 4).tolist()]
            if len(bounds) == len(group) + 1:
                self.update(zip(group, map(ids.tobytes().__getitem__, map(slice, bounds, bounds[1:])), strict=True))
            else:
                others.update(group)
        single = [w for w in others if w not in self]
        for w, ids in zip(single, tokenised(self.tokenizer, single), strict=True):
            self[w] = ids.tobytes()
        for w, stem, marks in marked:
            self[w] = self[stem] + self[marks]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        if len(self) > CACHED_WORDS:
            self.clear()
        split = [t.lower().split() if tokenised_by_word(t) else None for t in texts]
        self.learn(w for w in set().union(*filter(None, split)) if w not in self)
        for text, words in zip(texts, split, strict=True):
            if words is None:
                yield from tokenised(self.tokenizer, [text])
            else:
                yield np.frombuffer(b"".join(map(self.__getitem__, words)), dtype="<u4")


def tokenised_by_word(text: str) -> bool:
    """True where lower case and a split at white space surely leave the ids alone.

    The tokenizer composes characters and then lower-cases each by itself, so
    texts that aren't composed, final sigmas and special tokens are left to it.
    """
    if "<|" in text or any(c in text for c in NOT_SPACE):
        return False
    return text.isascii() or ("\u03a3" not in text and unicodedata.is_normalized("NFC", text.lower()))


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, size: int, end_id: int) -> DataFrame:
    """Pieces of at most ``size`` ids, numbered within their partition and length."""
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["start", "length", "ids_crc32", "doc_tokens", "part", "number"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, end = WordIds(tokenizer_file), np.array([end_id], dtype="<u4")
        part, seen = TaskContext.get().partitionId(), Counter()
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                b = whole.slice(at, ROWS_AT_ONCE)
                rows, owners = [], []
                for i, body in enumerate(ids.encode(b.column("text").to_pylist())):
                    body = np.append(body, end)
                    total = len(body)
                    for start in range(0, total, size):
                        n = min(size, total - start)
                        crc = zlib.crc32(body[start : start + n])
                        rows.append((start, n, crc, total, part, seen[n]))
                        owners.append(i)
                        seen[n] += 1
                columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [b.column("doc_id").take(pa.array(owners, pa.int64())), *columns], ["doc_id", *names]
                )

    texts = docs.select("doc_id", whole_text().alias("text"))
    return texts.mapInArrow(read, f"doc_id {id_type}, " + ", ".join(f"{n} long" for n in names))


def combinations(steps: int) -> list[tuple[int, ...]]:
    """All ways to fill ``steps`` with one, two or three parts, largest first."""
    ways = [(steps,)]
    for a in range((steps + 2) // 3, steps):
        if steps - a <= a:
            ways.append((a, steps - a))
        ways += [(a, b, steps - a - b) for b in range((steps - a + 1) // 2, min(a, steps - a - 1) + 1)]
    return ways


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Lawson and Hanson's active-set method for ``min |ax - b|`` with ``x >= 0``."""
    x = np.zeros(a.shape[1])
    active = np.zeros(a.shape[1], dtype=bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(b).max(initial=0)))
    for _ in range(3 * a.shape[0]):
        gradient = a.T @ (b - a @ x)
        gradient[active] = -np.inf
        if gradient.max(initial=-np.inf) <= tolerance:
            break
        active[int(gradient.argmax())] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            low = active & (trial <= tolerance)
            if not low.any():
                break
            gap = x[low] - trial[low]
            x = x + (trial - x) * (x[low] / np.where(gap > 0, gap, 1)).min()
            active &= x > tolerance
            x[~active] = 0
        x = trial
    return x


class Histogram:
    """Counts of pieces by length, with the longest length below a bound."""

    def __init__(self, counts: dict[int, int]):
        self.counts = {n: c for n, c in counts.items() if c > 0}
        self.lengths = sorted(self.counts)

    def longest(self, most: int, taken: Counter) -> int | None:
        i = bisect_right(self.lengths, most)
        while i:
            i -= 1
            if self.counts[self.lengths[i]] > taken[self.lengths[i]]:
                return self.lengths[i]
        return None

    def remove(self, pattern: Counter, times: int) -> None:
        for n, k in pattern.items():
            self.counts[n] -= k * times
            if not self.counts[n]:
                del self.counts[n]
                self.lengths.remove(n)


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[Counter, int]]:
    """Patterns of lengths, each with the number of sequences packed like it.

    Every pattern uses up a length or a combination's repeats, so their number
    is bounded by the lengths there are, whatever the number of documents.
    """
    left = Histogram(counts)
    plan: list[tuple[Counter, int]] = []

    def pack(steps: tuple[int, ...], most: int) -> int:
        """Pack sequences that begin with lengths of these steps; returns how many."""
        pattern: Counter[int] = Counter()
        gap = size
        for bound in (*(min(s * grain, size) for s in steps), None):
            while n := left.longest(gap if bound is None else min(bound, gap), pattern):
                if bound is not None and n <= bound - grain:
                    return 0
                pattern[n] += 1
                gap -= n
                if bound is not None:
                    break
            else:
                if bound is not None:
                    return 0
        times = min(most, *(left.counts[n] // k for n, k in pattern.items()))
        left.remove(pattern, times)
        plan.append((pattern, times))
        return times

    grain = -(-size // STEPS)
    ways = combinations(STEPS)
    wanted = np.zeros(STEPS)
    for n, c in counts.items():
        wanted[-(-n // grain) - 1] += c
    matrix = np.zeros((STEPS, len(ways)))
    for j, way in enumerate(ways):
        for s in way:
            matrix[s - 1, j] += 1
    repeats = np.floor(non_negative_least_squares(matrix, wanted) + 0.5).astype(int)
    for j in np.argsort([-max(w) for w in ways], kind="stable"):
        n = int(repeats[j])
        while n > 0 and (done := pack(ways[j], n)):
            n -= done
    while left.lengths:
        grain_of_longest = -(-left.lengths[-1] // grain)
        pack((grain_of_longest,), sum(left.counts.values()))
    return plan


class Places:
    """Where the n-th piece of each length goes, for arrays of pieces."""

    LENGTH_BITS = 48

    def __init__(self, plan: list[tuple[Counter, int]]):
        used: Counter[int] = Counter()
        rows, sequence = [], 0
        for pattern, times in plan:
            offset = 0
            for n, k in sorted(pattern.items(), reverse=True):
                rows.append(((n << self.LENGTH_BITS) + used[n], sequence, k, offset))
                used[n] += k * times
                offset += n * k
            sequence += times
        rows.sort()
        self.table = np.array(rows, dtype=np.int64).reshape(len(rows), 4)

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece."""
        key = (length << self.LENGTH_BITS) + number
        first, sequence, per_sequence, offset = self.table[
            np.searchsorted(self.table[:, 0], key, side="right") - 1
        ].T
        nth = key - first
        return sequence + nth // per_sequence, offset + nth % per_sequence * length


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    size: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Pack all documents, each closed by ``end_id``, into sequences of ``size`` ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a
    row per piece: ``doc_id``, ``start`` and ``length`` in the document's ids,
    ``ids_crc32`` of its ids as little-endian 32-bit numbers, ``doc_tokens``,
    ``sequence_id`` and ``offset``. Pieces lie in a sequence without gaps. A null
    or empty text is one piece, the closing id. Repeated rows are packed each.
    """
    with smaller_batches(docs.sparkSession):
        pieces = stored(tokenised_pieces(docs, tokenizer_file, size, end_id), "token-pieces")
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = stored(
        by_part.select("length", "part", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")),
        "piece-numbers",
    )
    counts = {r["length"]: r["n"] for r in firsts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = Places(plan_sequences(counts, size))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            length, number = (b.column(c).to_numpy() for c in ("length", "number"))
            sequence, offset = places.find(length, number)
            yield pa.RecordBatch.from_arrays(
                [*(b.column(c) for c in columns), pa.array(sequence), pa.array(offset)],
                [*columns, "sequence_id", "offset"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    numbered = pieces.join(firsts, ["length", "part"]).select(
        *columns, (F.col("number") + F.col("first")).alias("number")
    )
    longs = ", ".join(f"{c} long" for c in [*columns[1:], "sequence_id", "offset"])
    return numbered.mapInArrow(place, f"doc_id {id_type}, {longs}")
