"""Quality rules: fixed tests of repetition, and how a public vocabulary takes a text.

Ordinary prose of a language needs about the same number of tokens everywhere.
Noise, capitals and broken characters need more, and endlessly repeated text has
little token entropy. What is ordinary is learned from all documents, as bands for
each language (or script, where the language isn't known) and class of length.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specrank.llm.common import whole_text
from specrank.llm.words import STEP, Words, rolling, scramble, split_words
from specrank.session import ship_package, stored

SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 5
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
BLANKS = " \t\v\f\r"
TEXTS_AT_ONCE = 500

MEASURES = ("chars_per_token", "fallback_share", "token_entropy")
# A measure is out of its band beyond this many interquartile ranges, or beyond
# the least width where nearly all texts are alike.
FENCE = 2.5
LEAST_WIDTH = {"chars_per_token": 0.1, "fallback_share": 0.05, "token_entropy": 0.03}
# Rarer combinations of language and length are judged by the language alone.
MIN_CLASS = 50


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each text's values."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def repeated_words(words: Words) -> np.ndarray:
    """How many of each text's words lie in a five-word window that it holds twice."""
    owner = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    covered = np.zeros(len(owner) + 1, np.int64)
    if len(owner) >= WINDOW_WORDS:
        starts = np.flatnonzero(owner[: 1 - WINDOW_WORDS] == owner[WINDOW_WORDS - 1 :])
        own = scramble(owner[starts].astype(np.uint64) + np.uint64(1)) * STEP
        _, which, times = np.unique(
            rolling(words.hashes, WINDOW_WORDS)[starts] ^ own, return_inverse=True, return_counts=True
        )
        twice = starts[times[which] > 1]
        np.add.at(covered, twice, 1)
        np.add.at(covered, twice + WINDOW_WORDS, -1)
    return sums(np.cumsum(covered)[:-1] > 0, words.bounds)


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier one."""
    lines = [x for x in (text or "").split("\n") if x.strip(BLANKS)]
    return len(lines) - len(set(lines))


def script(word: str) -> str:
    """The script of a word's first letter, as Unicode names it."""
    letter = next(filter(str.isalpha, word), "")
    return unicodedata.name(letter, "").split(" ")[0] if letter else ""


class Vocabulary:
    """How a SentencePiece vocabulary takes words; it never joins two of them."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(len(self.model))])

    def measure(self, words: Words) -> dict[str, np.ndarray]:
        """Tokens of each text, the share of single bytes and the entropy of the tokens.

        Entropy is given as a share of what as many different tokens would have.
        """
        pieces = self.model.encode(words.distinct, num_threads=1) if words.distinct else []
        size = np.array([len(p) for p in pieces], np.int64)
        flat = np.fromiter((i for p in pieces for i in p), np.int64, int(size.sum()))
        first = np.cumsum(size) - size
        taken = size[words.codes]
        tokens = sums(taken, words.bounds)
        place = np.arange(taken.sum()) - np.repeat(np.cumsum(taken) - taken, taken)
        token = flat[np.repeat(first[words.codes], taken) + place]
        owner = np.repeat(np.arange(len(tokens)), tokens)
        kinds, times = np.unique(owner * len(self.is_byte) + token, return_counts=True)
        kind_owner = kinds // len(self.is_byte)
        some = np.maximum(tokens, 1)
        spread = np.log(some) - np.bincount(kind_owner, times * np.log(times), len(tokens)) / some
        return {
            "tokens": tokens,
            "fallback_share": np.bincount(owner, self.is_byte[token], len(tokens)) / some,
            "token_entropy": np.where(tokens > 1, spread / np.log(np.maximum(tokens, 2)), 1.0),
        }


def measure_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Counts of the fixed tests and the vocabulary's measures of every whole text."""
    spark = docs.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(vocabulary)
    name = vocabulary.rsplit("/", 1)[-1]
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(SparkFiles.get(name))
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                b = whole.slice(at, TEXTS_AT_ONCE)
                texts = b.column("text")
                words = split_words(texts)
                n_words = np.diff(words.bounds)
                sizes = [(len(w), sum(map(str.isalnum, w))) for w in words.distinct]
                by_word = np.array(sizes, np.int64).reshape(-1, 2)[words.codes]
                chars, letters = (sums(by_word[:, k], words.bounds) for k in (0, 1))
                found = vocabulary.measure(words)
                # The most frequent script of a text's words.
                scripts, of_word = np.unique([script(w) for w in words.distinct] or [""], return_inverse=True)
                owner = np.repeat(np.arange(b.num_rows), n_words)
                votes = np.bincount(owner * len(scripts) + of_word[words.codes], minlength=b.num_rows * len(scripts))
                columns = {
                    "doc_id": b.column("doc_id"),
                    "language": b.column("language"),
                    "script": pa.array(scripts[votes.reshape(b.num_rows, -1).argmax(axis=1)].tolist(), pa.string()),
                    "n_words": pa.array(n_words),
                    "word_chars": pa.array(chars),
                    "n_symbols": pc.count_substring_regex(texts, SYMBOLS).cast(pa.int64()),
                    "n_dup_lines": pa.array([repeated_lines(t) for t in texts.to_pylist()], pa.int64()),
                    "n_repeat_words": pa.array(repeated_words(words)),
                    "chars_per_token": pa.array(letters / np.maximum(found["tokens"], 1)),
                    **{k: pa.array(v) for k, v in found.items()},
                }
                yield pa.RecordBatch.from_pydict(columns)

    language = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    return docs.select("doc_id", whole_text().alias("text"), language.alias("language")).mapInArrow(
        read,
        f"doc_id {id_type}, language string, script string, n_words long, word_chars long, n_symbols long, "
        "n_dup_lines long, n_repeat_words long, chars_per_token double, tokens long, fallback_share double, "
        "token_entropy double",
    )


def bands(measured: DataFrame) -> DataFrame:
    """Lowest and highest ordinary value of each measure, per language and length class.

    Class -1 holds all lengths.
    """
    both = measured.withColumn("length_class", F.explode(F.array("length_class", F.lit(-1))))
    quartiles = [F.percentile_approx(m, [0.25, 0.75], 1000).alias(m) for m in MEASURES]
    found = both.groupBy("tongue", "length_class").agg(F.count("*").alias("n"), *quartiles)

    def band(measure: str) -> list[Column]:
        low, high = F.get(measure, F.lit(0)), F.get(measure, F.lit(1))
        width = F.greatest(FENCE * (high - low), F.lit(LEAST_WIDTH[measure]))
        return [(low - width).alias(f"{measure}_low"), (high + width).alias(f"{measure}_high")]

    return found.where((F.col("n") >= MIN_CLASS) | (F.col("length_class") == -1)).select(
        "tongue", "length_class", *[c for m in MEASURES for c in band(m)]
    )


def apply_rules(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Measure every document and decide whether it is kept.

    ``docs`` needs ``doc_id`` and ``text``, and may have ``lang``; other columns are
    ignored. ``vocabulary`` is the path of a SentencePiece model with byte fallback.
    Returns one row per row of ``docs``: ``doc_id``; ``n_words``; ``word_chars`` (their
    characters); ``n_symbols``; ``n_dup_lines`` (lines with a word that equal an
    earlier one); ``n_repeat_words`` (words in five-word windows that the text holds
    twice); ``base_failed`` (too few words, or over a fifth of them repeated);
    ``kept`` (neither that nor out of a band); ``chars_per_token``
    (letters and digits), ``fallback_share`` and ``token_entropy``.

    Null and empty texts have no words and fail. Repeated rows are judged alike and
    each counts in the bands. An empty table gives an empty result.
    """
    n_words, repeated = F.col("n_words"), F.col("n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
    measured = stored(
        measure_texts(docs, vocabulary).withColumns(
            {
                "base_failed": failed,
                "tongue": F.coalesce("language", "script"),
                # Each class holds texts twice as long as the one before.
                "length_class": F.floor(F.log2(F.greatest("tokens", F.lit(1)).cast("double"))).cast("int"),
            }
        ),
        "measured-texts",
    )
    found = stored(bands(measured.where("not base_failed")), "vocabulary-bands")
    of_length = found.where("length_class >= 0")
    of_all = found.where("length_class = -1").drop("length_class")
    limits = [c for c in of_all.columns if c != "tongue"]
    of_all = of_all.withColumnsRenamed({c: f"any_{c}" for c in limits})
    judged = measured.join(of_length, ["tongue", "length_class"], "left").join(of_all, "tongue", "left")
    ordinary = F.lit(True)
    for m in MEASURES:
        low, high = (F.coalesce(f"{m}_{end}", f"any_{m}_{end}") for end in ("low", "high"))
        ordinary = ordinary & F.col(m).between(low, high)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(ordinary, F.lit(False))).alias("kept"), *MEASURES,
    )
