"""Benchmark passages in training documents, found by spaced seeds.

A seed hashes some words of a window and ignores those that its mask leaves
out. So a passage with substituted words still shares seeds with its copy.
The seeds of documents and of benchmark items are joined. Where the two share
one, they are laid over each other at that place and compared word by word.

Most seeds of the documents match nothing. A filter of a fixed size, built from
the benchmark's seeds, stops nearly all of these before the join.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.llm.scratch import stored
from memberlens.llm.words import BASE, PUNCTUATION, run_hashes, word_hashes

#: Words of a window that each seed looks at. Any one substitution among twelve words leaves a seed whole, and so do nearly any two.
MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 3, 4, 7, 8), (0, 2, 3, 6, 8, 9), (0, 1, 2, 6, 7, 8))
#: The same for items of fewer than SHORT words, in which any one substitution leaves a seed whole.
SHORT, SHORT_MASKS = 10, ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))
#: A leak is a stretch with so many equal words, or of a shorter item that share of its words.
LEAST_WORDS, LEAST_SHARE = 13, 0.7
#: Items of fewer words are common phrases too, so only a whole line or text that equals one is a leak.
FEW_WORDS = 5
#: What a different word costs against an equal one, when the best stretch is chosen.
COST = 1.5
#: Bits of the filter, of which each seed sets two.
FILTER_BITS = 1 << 25


def masked(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """The seeds of one mask at each place; those of other masks differ."""
    return run_hashes(words, mask) ^ np.uint64(sum(1 << i for i in mask) * BASE % (1 << 64))


def whole(words: np.ndarray) -> np.ndarray:
    """The one seed of an item, line or text of few words. It equals no seed of a place within a text."""
    return ~masked(words, tuple(range(len(words))))


def item_seeds(words: np.ndarray) -> list[np.ndarray]:
    """A benchmark item's seeds at each of its places, for one mask after another."""
    if len(words) < FEW_WORDS:
        return [whole(words)] if len(words) else []
    return [masked(words, mask) for mask in (MASKS if len(words) >= SHORT else SHORT_MASKS)]


def text_seeds(text: str, words: np.ndarray, lines: bool) -> tuple[np.ndarray, np.ndarray]:
    """(seeds, places) of a document; with `lines` also those of its lines of few words."""
    seeds = [masked(words, mask) for mask in (*MASKS, *SHORT_MASKS)]
    places = [np.arange(len(s)) for s in seeds]
    if lines:
        ends = np.cumsum([0, *(len(word_hashes(line, PUNCTUATION)) for line in text.split("\n"))]).tolist()
        for start, end in {(0, len(words)), *zip(ends, ends[1:])}:
            if start < end < start + FEW_WORDS:
                seeds.append(whole(words[start:end]))
                places.append(np.array([start]))
    return np.concatenate(seeds), np.concatenate(places)


def filter_places(seed: str) -> tuple[F.Column, F.Column]:
    return F.col(seed).bitwiseAND(F.lit(FILTER_BITS - 1)), F.shiftright(seed, 32).bitwiseAND(F.lit(FILTER_BITS - 1))


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """The bits of all seeds, built in the tasks; whatever the benchmark's size, FILTER_BITS come to the driver."""
    at = seeds.select(F.explode(F.array(*filter_places("seed"))).alias("at")).select((F.col("at") + 1).alias("at"))
    parts = at.groupBy(F.bitmap_bucket_number("at").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")).collect()
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, some in parts:
        start = (part - 1) * len(some)
        bits[start:start + len(some)] = np.frombuffer(bytes(some), np.uint8)
    return bits


def may_hold(bits: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Which seeds the filter lets through: all of the benchmark, and a few others."""
    low = FILTER_BITS - 1
    set_ = lambda at: (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1
    through = np.flatnonzero(set_((seeds & np.uint64(low)).astype(np.int64)))
    return through[set_(((seeds[through] >> np.uint64(32)) & np.uint64(low)).astype(np.int64)) == 1]


def best_stretch(equal: np.ndarray, size: int) -> tuple[int, int, int]:
    """(start, words, equal words) of the best stretch of an overlap with an item of `size` words; short items are judged as a whole."""
    start, end = 0, len(equal)
    if size >= SHORT:
        sums = np.concatenate([[0], np.cumsum(np.where(equal, 1, -COST))])
        end = int(np.argmax(sums - np.minimum.accumulate(sums)))
        start = int(np.argmin(sums[:end + 1]))
    return start, end - start, int(equal[start:end].sum())


def best_stretches(text: pd.Series, item: pd.Series, size: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([best_stretch(a == b, n) for a, b, n in zip(text, item, size, strict=True)], columns=["start", "n_words", "n_equal"])


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`benchmark_leaks` with the MD5 digest of each text."""

    def read_items(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [word_hashes(t or "", PUNCTUATION).view(np.int64) for t in batch["text"]]
            yield pd.DataFrame({"item_id": batch["item_id"].astype("Int64"), "item_words": words})

    def seeds_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, words in zip(batch["item"], batch["item_words"], strict=True):
                for seeds in item_seeds(np.array(words, np.int64).view(np.uint64)):
                    yield pd.DataFrame({"seed": seeds.view(np.int64), "item": item, "offset": np.arange(len(seeds))})

    # Rows get keys of their own, as ids may be missing or repeated. They are stored, so retries keep them.
    items = stored(benchmark.select("item_id", "text").mapInPandas(read_items, "item_id long, item_words array<long>").withColumn("item", F.uuid()), "items")
    seeds = stored(items.select("item", "item_words").mapInPandas(seeds_of, "seed long, item string, offset int"), "seeds")
    bits = seed_filter(seeds)
    lines = not items.where(F.size("item_words").between(1, FEW_WORDS - 1)).isEmpty()

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = word_hashes(text or "", PUNCTUATION)
                found, places = text_seeds(text, words, lines) if len(words) else (words, words)
                through = may_hold(bits, found)
                if len(through):
                    rows.append((doc_id, hashlib.md5(text.encode()).hexdigest(), words.view(np.int64), found[through].view(np.int64), places[through]))
            yield pd.DataFrame(rows, columns=["doc_id", "digest", "words", "seeds", "places"]).astype({"doc_id": "Int64"})

    texts = stored(documents.select("doc_id", "text").mapInPandas(
        look, "doc_id long, digest string, words array<long>, seeds array<long>, places array<int>").withColumn("row", F.uuid()), "candidates")
    met = (texts.select("row", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select("row", F.col("s.seeds").alias("seed"), "s.places")
           .join(seeds, "seed").select("row", "item", (F.col("places") - F.col("offset")).alias("shift")).distinct())
    low, high = F.greatest("shift", F.lit(0)), F.least(F.col("shift") + F.size("item_words"), F.size("words"))
    # Only the overlap of the two goes to Python, however long the text is.
    laid = met.join(items, "item").join(texts.drop("seeds", "places"), "row").select(
        "row", "doc_id", "digest", "item_id", low.alias("low"), F.size("item_words").alias("size"), F.slice("words", low + 1, high - low).alias("a"),
        F.slice("item_words", low - F.col("shift") + 1, high - low).alias("b"))
    compared = F.pandas_udf(best_stretches, "start int, n_words int, n_equal int")
    best = laid.select("*", compared("a", "b", "size").alias("c")).where(
        F.col("c.n_equal") >= F.least(F.lit(LEAST_WORDS), LEAST_SHARE * F.col("size")))
    first = (F.col("low") + F.col("c.start")).cast("long")
    return best.groupBy("row", "doc_id", "digest", "item_id").agg(
        F.max_by(F.struct(first.alias("first_word"), F.col("c.n_words").cast("long").alias("n_words"), F.col("c.n_equal").cast("long").alias("n_equal")),
                 F.struct("c.n_equal", -first)).alias("m")).select("doc_id", "digest", "item_id", "m.*")


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, n_equal): a row for each document and benchmark item that it holds.

    Texts are compared as words without punctuation, A-Z as a-z. An item of
    fewer than FEW_WORDS words must be a whole line or text. Of several places
    the one with most equal words counts, then the first. NULL and empty texts
    match nothing. Rows without an id are compared too, and repeated rows each have their own result.
    """
    return leaks(documents, benchmark).drop("digest")


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, unchanged. Texts decide, so rows without a doc_id are judged like all others."""
    leaked = leaks(documents, benchmark).select("digest").distinct()
    return documents.join(leaked, F.md5(documents["text"].cast("binary")) == leaked["digest"], "left_anti").select(documents.columns)
