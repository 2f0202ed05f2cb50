"""Phrases whose words belong together, from exact counts of all phrases in a corpus.

A phrase is frequent only if all shorter phrases in it are. So phrases of one word
are counted first, then those of two words that are both frequent, then longer ones
made of frequent pairs. Each round leaves a bitmap of the frequent phrases' hashes, of a
fixed size, which the next one uses to pass over most of the text. Phrases that share a bit with a
frequent one are merely counted in vain; all counts are exact.

The frequent phrases are then laid out twice: in the order of their first words and
in that of their last. In the first order a phrase follows all phrases that it
starts with, in the second all that it ends with. One pass over each therefore
meets every count that a phrase is compared with, and holds four phrases at a time.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlens.llm.scratch import stored

#: What ends a piece of text; no phrase crosses it.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
END = b"."
TABLE = bytes.maketrans(bytes(range(65, 91)) + PIECE_ENDS, bytes(range(97, 123)) + END * len(PIECE_ENDS))
MOST_WORDS = 4
#: Bits of each bitmap: 8 MB, however large the corpus.
BITS = 1 << 26
ROW_BITS = 1 << 15
#: Bytes of text that are counted at once; a piece is never divided.
SLICE = 1 << 21


def slices(texts: list[bytes], size: int = SLICE) -> Iterator[bytes]:
    """All texts in lower case with an end mark after each piece, cut after marks."""
    data = END.join([*texts, b""]).translate(TABLE)
    at = 0
    while at < len(data):
        end = data.find(END, at + size) + 1 or len(data)
        yield data[at:end]
        at = end


def phrase_counts(data: bytes, sizes: tuple[int, ...], lang: bytes, frequent: list[np.ndarray]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """(phrases, counts) for each number of words in sizes, if the shorter phrases in them have a bit in the bitmaps for 1, 2, ... words.

    Hashes are of the phrase behind its language. That of a phrase goes on from that of the phrase without its last word.
    """
    words = (END + data).replace(END, b" . ").split()
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}  # the end mark comes first, so it is 0
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    vocabulary, tails = pa.array(list(number), pa.string()), [b" " + w for w in number]
    alive = np.append(ids != 0, False)
    codes, hashes = np.zeros(len(ids), np.int64), np.array([zlib.crc32(lang)])
    for n in range(1, sizes[-1] + 1):
        places = np.flatnonzero(alive[:-1] & alive[1:] if n > 1 else alive)
        group, different = pd.factorize(codes[places] * len(number) + ids[places + n - 1])
        first = np.empty(len(different), np.int64)
        first[group] = places
        if n in sizes:
            parts = [vocabulary.take(pa.array(ids[first + k])) for k in range(n)]
            yield pc.binary_join_element_wise(*parts, " "), np.bincount(group, minlength=len(first))
        if n == sizes[-1]:
            return
        if n <= len(frequent):
            last = map(tails.__getitem__, ids[first + n - 1].tolist())
            hashes = np.fromiter(map(zlib.crc32, last, hashes[codes[first]].tolist()), np.int64, len(first))
            at = hashes % (8 * len(frequent[n - 1]))
            kept = (frequent[n - 1][at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)[group]
        else:
            kept = True
        alive[:] = False
        alive[places] = kept
        codes[places] = group


def counted(documents: DataFrame, sizes: tuple[int, ...], frequent: list[np.ndarray], slice_bytes: int = SLICE) -> DataFrame:
    """(lang, phrase, n): phrases of these numbers of words, less those that the bitmaps rule out."""
    shared = documents.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang)).cast(pa.binary()).to_pylist()
                for data in slices(texts, slice_bytes):
                    for phrases, counts in phrase_counts(data, sizes, lang.as_py().encode(), shared.value):
                        yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(phrases)), phrases, pa.array(counts, pa.int64())], ["lang", "phrase", "n"])

    rows = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text <> ''")
    return rows.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def bitmap(phrases: DataFrame, bits: int = BITS) -> np.ndarray:
    """The bits of phrases' hashes, put together from rows of 4 KB, of which there are bits / ROW_BITS at most."""
    bit = F.crc32(F.concat_ws(" ", "lang", "phrase").cast("binary")) % bits
    rows = phrases.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / ROW_BITS).alias("row")).agg(
        F.bitmap_construct_agg(F.col("bit") % ROW_BITS).alias("bits"))
    out = np.zeros(bits // 8, np.uint8)
    for row in rows.toLocalIterator():
        at = row["row"] * ROW_BITS // 8
        out[at:at + ROW_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return out


def beside_shorter(phrases: DataFrame, from_left: bool) -> DataFrame:
    """(lang, phrase, n, parts, longer) for phrases of two words and more, from one pass in order.

    parts has the counts of the phrases of 1, 2, ... words that the phrase starts
    with (from the right: ends with); longer is the largest count of a phrase
    with one word more that starts (ends) with it, else 0. Phrases that begin (end) with the same word
    meet in one task, which holds a few of them at a time.
    """
    words = F.split("phrase", " ")
    ordered = phrases.select("lang", "phrase", "n", (words if from_left else F.reverse(words)).alias("words"))

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The phrases that the current one starts with, shortest first: [lang, words, phrase, n, parts, longer].
        open_: list[list] = []
        out: list[list] = []

        def close(to: int) -> None:
            while len(open_) > to:
                row = open_.pop()
                if open_:
                    open_[-1][5] = max(open_[-1][5], row[3])
                if len(row[1]) > 1:
                    out.append(row)

        for batch in batches:
            for lang, phrase, n, words in batch.itertuples(index=False):
                words = tuple(words)
                same = len(open_)
                while same and (open_[same - 1][0] != lang or words[:same] != open_[same - 1][1]):
                    same -= 1
                close(same)
                open_.append([lang, words, phrase, n, [x[3] for x in open_], 0])
            yield frame(out)
            out.clear()
        close(0)
        yield frame(out)

    def frame(rows: list[list]) -> pd.DataFrame:
        return pd.DataFrame({"lang": [x[0] for x in rows], "phrase": [x[2] for x in rows], "n": [x[3] for x in rows],
                             "parts": [x[4] for x in rows], "longer": [x[5] for x in rows]}).astype(
                                 {"lang": object, "phrase": object, "n": "int64", "parts": object, "longer": "int64"})

    return (ordered.repartition("lang", F.col("words")[0]).sortWithinPartitions("lang", "words")
            .mapInPandas(merge, "lang string, phrase string, n long, parts array<long>, longer long"))


def collocations(documents: DataFrame, least: int = 30, most: int = 2000, bits: int = BITS, slice_bytes: int = SLICE) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's strongest phrases of two to four words.

    a, l and r count the phrase and the two parts of its weakest cut, n all words
    of the language. The score is 2,000,000 * a / (l + r), rounded down. Phrases
    that occur fewer than `least` times are left out, and those that mostly, in 80% of
    cases, occur within one longer phrase. Repeated rows count each time, a NULL text has no words, and a NULL lang counts as `und`.
    """
    words = stored(counted(documents, (1,), [], slice_bytes), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    phrases = words.where(F.col("n") >= least)
    bitmaps = [bitmap(phrases, bits)]
    pairs = stored(counted(documents, (2,), bitmaps, slice_bytes).where(F.col("n") >= least), "pairs")
    bitmaps.append(bitmap(pairs, bits))
    longer = stored(counted(documents, tuple(range(3, MOST_WORDS + 1)), bitmaps, slice_bytes).where(F.col("n") >= least), "longer-phrases")
    phrases = phrases.unionByName(pairs).unionByName(longer)
    starts = beside_shorter(phrases, True).withColumnsRenamed({"parts": "starts", "longer": "after"})
    ends = beside_shorter(phrases, False).select("lang", "phrase", F.col("parts").alias("ends"), F.col("longer").alias("before"))
    exact = lambda name: F.col(name).cast("decimal(20)")
    cuts = F.transform("starts", lambda l, k: F.struct(l.alias("l"), F.element_at("ends", -k - 1).alias("r"), k.alias("k")))
    scored = F.transform(F.col("cuts"), lambda c: F.struct(
        F.call_function("div", exact("n") * 2_000_000, c["l"].cast("decimal(20)") + c["r"].cast("decimal(20)")).cast("long").alias("score"), c["k"].alias("k"), c["l"].alias("l"), c["r"].alias("r")))
    rows = (starts.join(ends, ["lang", "phrase"])
            .where(exact("n") * 80 > F.greatest("after", "before").cast("decimal(20)") * 100)
            .withColumn("cuts", cuts).select("lang", "phrase", F.col("n").alias("a"), F.array_min(scored).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))
