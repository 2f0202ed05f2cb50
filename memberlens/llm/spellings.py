"""Spelling variants: words one letter apart, found with FM-indexes over the vocabulary.

If two words differ by one letter, either the first half of the shorter one is
whole in both, or its second half is. So each word is looked up twice: one half
exactly, then the other with one error. The half that is read first decides which
words can match, and words travel to the same task by it. A task indexes the
words of its groups, each word behind a mark, and keeps for every search only an
interval of ranks among the sorted suffixes. Reading one more letter narrows it.

The first search reads words from the left and the second from the right, so one
index holds the words reversed and the other as they are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.llm.scratch import stored

LEAST_LETTERS = 7
#: Words that a task indexes at once. Groups are never divided, so a larger one has an index of its own.
WORDS_PER_INDEX = 20_000
#: Distinct words that a task counts before it passes them on.
WORDS_HELD = 300_000


def vocabulary(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = 2) -> DataFrame:
    """(word, n): the letter runs of all texts with A-Z as a-z, and how often each occurs, without short and rare ones.

    A NULL text has no words. Repeated rows count each time.
    """
    run = re.compile(f"[A-Za-zÀ-ÿ]{{{least_letters},}}")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"].fillna(""):
                seen.update(run.findall(text))
                if len(seen) > WORDS_HELD:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pd.DataFrame({"word": pd.Series(list(seen), dtype=object), "n": pd.Series(list(seen.values()), dtype="int64")})

    rows = documents.select("text").mapInPandas(count, "word string, n long")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return rows.groupBy(F.translate("word", capitals, capitals.lower()).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class Index:
    """Distinct words, each followed by an end mark, with the ranks of all their suffixes.

    Searches read words from their ends. `before[i]` is the letter in front of the
    suffix of rank i; (letter, rank) pairs in order give the rank of a suffix that is one letter longer.
    """

    def __init__(self, words: list[str]):
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        codes = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), "<u4").astype(np.int64)
        self.letters, codes = np.unique(np.append(codes, 0), return_inverse=True)
        codes = codes[:-1]
        n, ends = len(codes), np.cumsum(sizes) - 1
        # Suffixes end at their word's mark. Ranks by 1, 2, 4, ... letters; equal suffixes stay in the order of their words.
        left = np.repeat(ends, sizes) - np.arange(n)
        rank, span = codes, 1
        while True:
            following = np.where(left >= span, rank[np.minimum(np.arange(n) + span, n - 1)] + 1, 0)
            order = np.argsort(rank * (int(rank.max()) + 2) + following, kind="stable")
            key = rank[order] * (int(rank.max()) + 2) + following[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]]))
            if span > int(sizes.max()):
                break
            span *= 2
        starts = ends - sizes + 1
        before = np.where(np.isin(order, starts), 0, codes[order - 1])
        self.n = n
        self.places = np.sort(before * (n + 1) + np.arange(n))
        #: Ranks that begin a word come first among the places, in the order of whole words.
        self.word_at = np.searchsorted(starts, order[np.flatnonzero(before == 0)])

    def narrowed(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of suffixes that have this letter in front of those in [low, high)."""
        return np.searchsorted(self.places, letter * (self.n + 1) + low), np.searchsorted(self.places, letter * (self.n + 1) + high)


def one_letter_apart(words: list[str], size: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(i, j): words that differ by a replaced letter, or by one more letter in j, past the first exact[i] letters from the end.

    Words are read from their ends. Only those with size[i] > 0 are looked up.
    """
    index = Index(words)
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    codes = np.searchsorted(index.letters, codes)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
    found = []
    word = np.flatnonzero(size)
    # All words stand at the marks, whose ranks come first.
    low, high = np.zeros(len(word), np.int64), np.full(len(word), len(words), np.int64)
    at = np.zeros(len(word), np.int64)
    erred = [np.zeros(0, np.int64)] * 4
    every = np.arange(1, len(index.letters))

    def step(word, low, high, at):
        low, high = index.narrowed(codes[ends[word] - 1 - at], low, high)
        return word, low, high, at + 1

    def kept(mask, *columns):
        return [c[mask] for c in columns]

    while len(word) or len(erred[0]):
        # Searches with their error behind them: read on exactly, up to the mark.
        e_word, e_low, e_high, e_at = erred
        done = e_at == size[e_word]
        if done.any():
            first, last = index.narrowed(np.zeros(int(done.sum()), np.int64), e_low[done], e_high[done])
            whole = last > first
            found.append((e_word[done][whole], index.word_at[first[whole]]))
        e_word, e_low, e_high, e_at = step(*kept(~done, *erred))
        erred = kept(e_high > e_low, e_word, e_low, e_high, e_at)
        # Searches without an error yet. One that only the word itself answers is over.
        word, low, high, at = kept(high - low > 1, word, low, high, at)
        may = at >= exact[word]
        if may.any():
            w, lo, hi, a = kept(may, word, low, high, at)
            # The letters that can follow: those in a small interval, else the whole alphabet.
            n = np.full(len(w), len(every))
            i = np.repeat(np.arange(len(w)), n)
            letter = np.tile(every, len(w))
            new_low, new_high = index.narrowed(letter, lo[i], hi[i])
            i, letter, new_low, new_high = kept(new_high > new_low, i, letter, new_low, new_high)
            inside = a[i] < size[w[i]]
            other = np.ones(len(i), bool)
            other[inside] = letter[inside] != codes[ends[w[i][inside]] - 1 - a[i][inside]]
            # An added letter equal to the one it stands before could as well stand after it, so only other letters count here.
            more = kept(other, w[i], new_low, new_high, a[i])
            replaced = kept(other & inside, w[i], new_low, new_high, a[i] + 1)
            erred = [np.concatenate(x) for x in zip(erred, more, replaced)]
        word, low, high, at = step(*kept(at < size[word], word, low, high, at))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.unique(np.stack([np.concatenate(x) for x in zip(*found)]), axis=1))


def near_words(words: DataFrame, least_letters: int = LEAST_LETTERS, words_per_index: int = WORDS_PER_INDEX) -> DataFrame:
    """(word, near, near_n): all pairs of distinct words with one letter added, left out or replaced, each from both sides.

    words has (word, n), each word once. A group, the words of neighbouring lengths
    that share a half of at least three letters, is held by one task; its size is
    bounded by the vocabulary's, not by how often words occur.
    """
    # As the shorter word of a pair a word has its own length, as the longer one a length less.
    size = F.explode(F.expr(f"filter(array(length(word), length(word) - 1), x -> x >= {least_letters})")).alias("size")
    half = F.floor(F.col("size") / 2).cast("int")
    sides = F.array(
        F.struct(F.lit(True).alias("left"), F.substring("word", F.lit(1), half).alias("half")),
        F.struct(F.lit(False).alias("left"), F.expr("right(word, size - cast(floor(size / 2) as int))").alias("half")))
    keyed = words.select("word", "n", size).select("word", "n", "size", F.explode(sides).alias("side")).select("word", "n", "size", "side.*")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if len(held) < words_per_index:
                continue
            key = held[["left", "size", "half"]]
            last = (key != key.iloc[-1]).any(axis=1).to_numpy().nonzero()[0]
            if len(last):
                yield from pairs(held.iloc[:last[-1] + 1])
                held = held.iloc[last[-1] + 1:]
        if held is not None and len(held):
            yield from pairs(held)

    def pairs(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for left, side in rows.groupby("left"):
            word, n, size = side["word"].to_numpy(object), side["n"].to_numpy(), side["size"].to_numpy()
            half = size // 2 if left else size - size // 2
            # A letter for the length keeps groups apart; it is read first.
            spelled = [(w[::-1] if left else w) + chr(0x1000 + min(s, 0xC000)) for w, s in zip(word, size)]
            own = np.fromiter(map(len, word), np.int64, len(word)) == size
            i, j = one_letter_apart(spelled, np.where(own, size + 1, 0), half + 1)
            if not left:  # pairs that share their left half are found from there
                new = np.array([word[a][:size[a] // 2] != word[b][:size[a] // 2] for a, b in zip(i, j)], bool)
                i, j = i[new], j[new]
            longer = ~own[j]
            yield pd.DataFrame({"word": np.concatenate([word[i], word[j[longer]]]), "near": np.concatenate([word[j], word[i[longer]]]),
                                "near_n": np.concatenate([n[j], n[i[longer]]])})

    return (keyed.repartition("left", "size", "half").sortWithinPartitions("left", "size", "half")
            .mapInPandas(search, "word string, near string, near_n long"))


def with_forms(words: DataFrame, least_ratio: int = 10, least_letters: int = LEAST_LETTERS, words_per_index: int = WORDS_PER_INDEX) -> DataFrame:
    """(word, n, form, root, n_near, form_n): each word's near words counted, and the usual spelling it stands for.

    The form is the most frequent near word (of equals the first in order), if it
    is least_ratio times as frequent as the word. root follows forms to the last.
    """
    words = stored(words.select("word", "n"), "words")
    best = near_words(words, least_letters, words_per_index).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    usual = (-F.col("best.minus_n")).cast("decimal(20)") >= F.col("n").cast("decimal(20)") * least_ratio
    rows = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.minus_n")).alias("form_n")), "spellings")
    # Each form is least_ratio times as frequent as the one before, so chains are short; every round doubles the steps taken.
    roots = rows.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    longest, most = 0, rows.agg(F.max("n")).first()[0] or 0
    while most >= least_ratio > 1:
        most, longest = most // least_ratio, longest + 1
    for _ in range(longest.bit_length()):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("ahead", "root").alias("root")), "roots")
    return rows.join(roots, "word", "left").select("word", "n", "form", F.coalesce("root", "word").alias("root"), "n_near", "form_n")
