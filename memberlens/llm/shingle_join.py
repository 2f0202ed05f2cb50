"""Near-duplicate documents: a Jaccard join on word shingles with rare-first prefixes.

Two sets of shingles whose Jaccard similarity reaches the threshold share a
shingle among the first few of each, in any common order. Here rare shingles
come first, so that few documents meet at each. The join works in two steps:

1. Documents with equal sets are linked, and only the first of them goes on. Of
   those that meet at a shingle, each is compared with the first.
   That links groups of copies, however large, at the cost of their size.
2. Documents that meet and are not yet linked, by whatever way, are compared
   in pairs, unless their lengths or the shingle's places already rule it out.

So each pair is compared at most once, and no link between groups is missed.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.llm.links import components
from memberlens.llm.scratch import stored
from memberlens.llm.words import mixed, shingles

#: Shingles are counted in so many slots, whose number doesn't grow with the corpus.
SLOTS, SLICES = 1 << 18, 64
#: Up to so many ids of 8 bytes are broadcast; more are joined by a shuffle.
BROADCAST_IDS = 4_000_000


def bitmap(grams: np.ndarray) -> np.ndarray:
    """Which parts of the hashes' range the shingles fall into, of at least four parts for each."""
    bits = max(3, (4 * len(grams) - 1).bit_length())
    held = np.zeros(1 << bits, bool)
    held[(grams >> np.uint64(64 - bits)).astype(np.int64)] = True
    return held


def summaries(documents: DataFrame, size: int) -> DataFrame:
    """(doc_id, n, digest, bits, slice): each document's number of shingles, a hash of their set, and their bitmap.

    Rows with a slice hold counts instead: how many shingles of one task's
    documents fall into each slot of that slice.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            sets = [shingles(t or "", size) for t in batch["text"]]
            for grams in sets:
                np.add.at(total, (grams % np.uint64(SLOTS)).astype(np.int64), 1)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n": list(map(len, sets)), "digest": [int(np.bitwise_xor.reduce(mixed(g + np.uint64(1)), initial=np.uint64(len(g))).view(np.int64)) for g in sets],
                                "bits": [np.packbits(bitmap(g)).tobytes() for g in sets],
                                "slice": pd.Series([None] * len(sets), dtype="Int32")})
        if total.any():
            yield pd.DataFrame({"doc_id": pd.Series([None] * SLICES, dtype="Int64"), "n": 0, "digest": 0, "bits": [x.tobytes() for x in total.reshape(SLICES, -1)],
                                "slice": pd.Series(range(SLICES), dtype="Int32")})

    return documents.select("doc_id", "text").mapInPandas(summarise, "doc_id long, n long, digest long, bits binary, slice int")


def slot_counts(summary: DataFrame) -> np.ndarray:
    """How many shingles of all documents fall into each slot, by their hash."""

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.iloc[:1].assign(bits=[sum(np.frombuffer(x, np.int64) for x in rows["bits"]).tobytes()])

    schema = "slice int, part int, bits binary"
    parts = summary.where("slice IS NOT NULL").select("slice", (F.spark_partition_id() % 256).alias("part"), "bits")
    # One row for each slice in the end, whatever the size of the corpus.
    rows = parts.groupBy("slice", "part").applyInPandas(add, schema).groupBy("slice").applyInPandas(add, schema).collect()
    return np.concatenate([np.frombuffer(r.bits, np.int64) for r in sorted(rows, key=lambda r: r.slice)]) if rows else np.zeros(SLOTS, np.int64)


def prefixes(documents: DataFrame, slots: np.ndarray, size: int, percent: int) -> DataFrame:
    """(gram, doc_id, n, place): the rarest shingles of each document, as many as the threshold needs."""
    counts = documents.sparkSession.sparkContext.broadcast(slots)  # 2 MB, always

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out, held = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                grams = shingles(text or "", size)
                n = len(grams)
                if n:
                    order = np.argsort(counts.value[(grams % np.uint64(SLOTS)).astype(np.int64)], kind="stable")[:n - -(-percent * n // 100) + 1]
                    out.append((grams[order].view(np.int64), doc_id, n))
                    held += len(order)
                if held > 200_000:
                    yield table(out)
                    out, held = [], 0
            if out:
                yield table(out)

    def table(parts: list[tuple[np.ndarray, int, int]]) -> pd.DataFrame:
        lengths = [len(g) for g, _, _ in parts]
        return pd.DataFrame({
            "gram": np.concatenate([g for g, _, _ in parts]), "doc_id": np.repeat(np.array([d for _, d, _ in parts], np.int64), lengths),
            "n": np.repeat(np.array([n for _, _, n in parts], np.int32), lengths), "place": np.concatenate([np.arange(k, dtype=np.int32) for k in lengths])})

    return documents.select("doc_id", "text").where("doc_id IS NOT NULL").mapInPandas(first, "gram long, doc_id long, n int, place int")


def meetings(prefix: DataFrame) -> DataFrame:
    """The rows of prefixes whose shingle another row has too, with the smallest doc_id of those as `leader`.

    Rows of a shingle pass by in order of doc_id, so only the last one is held.
    """

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            if last is not None:
                batch = pd.concat([last, batch], ignore_index=True)
            else:
                batch["leader"], batch["out"] = batch["doc_id"], False
            gram = batch["gram"].to_numpy()
            new = np.concatenate([[True], gram[1:] != gram[:-1]])
            start = np.maximum.accumulate(np.where(new, np.arange(len(gram)), 0))
            first = batch["doc_id"].to_numpy().copy()
            first[0] = batch["leader"].iloc[0]
            batch["leader"] = first[start]
            shared = ~new | np.concatenate([~new[1:], [False]])
            if last is not None:
                shared[0] &= not last["out"].iloc[0]
            yield batch.loc[shared, ["gram", "doc_id", "n", "place", "leader"]]
            last = batch.iloc[-1:].assign(out=bool(shared[-1]) or (len(batch) == 1 and last is not None and bool(last["out"].iloc[0])))

    return prefix.repartition("gram").sortWithinPartitions("gram", "doc_id").mapInPandas(
        meet, "gram long, doc_id long, n int, place int, leader long")


def similar(a: Column, b: Column, size: int, percent: int) -> Column:
    """Whether the shingles of two texts are similar enough."""

    @F.pandas_udf("boolean")
    def compare(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known = functools.lru_cache(64)(lambda text: shingles(text, size))
        for left, right in batches:
            yield pd.Series([x == y or overlap(known(x), known(y), percent) for x, y in zip(left, right, strict=True)], dtype=bool)

    return compare(a, b)


def overlap(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 times the intersection of two sorted sets is at least percent times their union."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def can_be_similar(n_a: int, bits_a: bytes, n_b: int, bits_b: bytes, percent: int) -> bool:
    """The suffix filter: whether bitmaps leave room for enough shared shingles. It never rejects a similar pair."""
    a, b = (np.unpackbits(np.frombuffer(x, np.uint8)).astype(bool) for x in (bits_a, bits_b))
    least = min(len(a), len(b))
    a, b = a.reshape(least, -1).any(axis=1), b.reshape(least, -1).any(axis=1)
    shared = int((a & b).sum()) + min(n_a - int(a.sum()), n_b - int(b.sum()))
    return 100 * shared >= percent * (n_a + n_b - shared)


def possible(pairs: DataFrame, summary: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) that pass the length filter and the suffix filter."""

    @F.pandas_udf("boolean")
    def passes(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for columns in batches:
            yield pd.Series([can_be_similar(*x, percent) for x in zip(*columns, strict=True)], dtype=bool)

    left, right = (summary.where("doc_id IS NOT NULL").select(*[F.col(c).alias(f"{c}_{x}") for c in ("doc_id", "n", "bits")]).withColumnRenamed(
        f"doc_id_{x}", x) for x in "ab")
    return (pairs.join(left, "a").join(right, "b").where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
            .where(passes("n_a", "bits_a", "n_b", "bits_b")).select("a", "b").distinct())


def small(ids: DataFrame) -> DataFrame:
    """Stored ids, marked for a broadcast if they are few enough; otherwise joins with them shuffle."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def same_sets(summary: DataFrame) -> DataFrame:
    """(a, b): documents whose set of shingles one of a smaller doc_id has too, with the smallest such doc_id."""
    known = summary.where("doc_id IS NOT NULL AND n > 0").select("doc_id", "n", "digest")
    firsts = known.groupBy("n", "digest").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last").drop("last")
    return known.join(firsts, ["n", "digest"]).where("doc_id > b").select(F.col("doc_id").alias("a"), "b").distinct()


def verified(pairs: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose texts are similar."""
    ids = stored(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "ids")
    texts = stored(documents.select("doc_id", "text").join(small(ids), "doc_id", "left_semi"), "texts")
    left, right = (texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    return stored(pairs.join(left, "a").join(right, "b").where(similar(F.col("text_a"), F.col("text_b"), size, percent)).select("a", "b"), "links")


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """(doc_id, component_id) of the documents that are linked with any other.

    Two documents link when their sets of distinct shingles, runs of `size`
    words, have a Jaccard similarity of percent / 100 or more. component_id is
    the smallest doc_id that links lead to. NULL and empty texts link with
    nothing, and rows without a doc_id are left out. Of rows with one doc_id,
    all texts are compared, and any of them links that doc_id.
    """
    return linked(documents, stored(summaries(documents, size), "summaries"), size, percent)


def linked(documents: DataFrame, summary: DataFrame, size: int, percent: int) -> DataFrame:
    """`near_duplicates` with the documents' summaries at hand."""
    # Copies have the links of the first of them, so they go before anything is shuffled.
    copies = stored(same_sets(summary), "copies")
    documents = documents.select("doc_id", "text").join(small(copies.select(F.col("a").alias("doc_id"))), "doc_id", "left_anti")
    met = stored(meetings(prefixes(documents, slot_counts(summary), size, percent)), "meetings")
    # Of the documents that are first at a shingle, the one that is so most often is compared.
    leaders = (met.where("doc_id <> leader").groupBy("doc_id", "leader").count()
               .groupBy("doc_id").agg(F.max_by("leader", F.struct("count", -F.col("leader"))).alias("leader")))
    tried = stored(possible(leaders.select(F.col("doc_id").alias("a"), F.col("leader").alias("b")), summary, percent), "tried")
    links = verified(tried, documents, size, percent).union(copies)
    groups = components(links)

    placed = met.drop("leader").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id"))
    apart = placed.groupBy("gram").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high")).where("low < high").select("gram")
    open_ = stored(placed.join(apart, "gram", "left_semi"), "apart")
    a, b = (open_.select("gram", *[F.col(c).alias(f"{c}_{x}") for c in ("doc_id", "n", "place", "component_id")]) for x in "ab")
    # Positional filter: at the first shingle that two documents share, all others they share are still to come in both.
    # So a similar pair passes at that shingle, whatever it does at the next ones. The shorter document fails it against
    # any longer one where too few of its shingles are to come. Such rows go before the join, so that the shingles of a
    # template, which come after a text's own rarer ones, don't pair all its texts.
    most = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    shorter = a.where((100 + percent) * (F.col("n_a") - F.col("place_a")) >= 2 * percent * F.col("n_a"))
    pairs = (shorter.join(b, "gram")
             .where((F.col("component_id_a") != F.col("component_id_b")) & (F.struct("n_a", "doc_id_a") < F.struct("n_b", "doc_id_b")))
             .where((F.col("n_a") * 100 >= F.col("n_b") * percent)
                    & (most * 100 >= percent * (F.col("n_a") + F.col("n_b") - most)))
             .select(F.greatest("doc_id_a", "doc_id_b").alias("a"), F.least("doc_id_a", "doc_id_b").alias("b")).distinct()
             .join(tried, ["a", "b"], "left_anti"))
    more = verified(stored(possible(pairs, summary, percent), "pairs"), documents, size, percent)
    return components(links.union(more)).select(F.col("id").alias("doc_id"), "component_id")


def with_components(documents: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document; one without links is its own component."""

    summary = stored(summaries(documents, size), "summaries")
    return summary.where("slice IS NULL").select("doc_id", F.col("n").alias("n_shingles")).join(
        linked(documents, summary, size, percent), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(documents: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """The documents without those that are linked with one of a smaller doc_id. Rows without a doc_id stay."""
    extra = near_duplicates(documents, size, percent).where("doc_id <> component_id").select("doc_id")
    return documents.join(extra, "doc_id", "left_anti").select(documents.columns)
