"""Long byte strings that occur more than once, found with run-length indexes.

Any `length` bytes of a text belong to the segment of their smallest k-gram.
Equal strings have the same one, so strings that repeat meet when segments are
grouped by it, and most text never meets anything and drops out early.

Of the segments that meet, equal ones are covered as a whole. For the others an
index is built: suffixes in order, the Burrows-Wheeler transform, and for each
end of its runs a sample, which is a place in the text and its match with the
neighbour in that order. Inside a run, the match at the next place is one byte
shorter. So the samples alone give the matching statistics of every place, and
those of `length` bytes or more mark what is repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.llm.scratch import stored
from memberlens.llm.words import BYTES, mixed, powers

GRAM = 32
#: Bytes of segments that one index holds, and segments of one k-gram beyond which single strings are compared instead.
INDEX_BYTES, MOST_SEGMENTS = 1 << 20, 20_000
#: Distinct bytes have distinct values here; the table of `words` takes A-Z as a-z.
EXACT = BYTES + np.arange(256, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def stretch_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each stretch of bytes."""
    up, down = powers(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(EXACT[data] * up[:len(data)])])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def segments(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(gram, digest, start, size) of the segments: strings of `length` bytes in a row that have one smallest k-gram."""
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none.astype(np.uint64), none, none
    at = np.arange(len(data) - GRAM + 1)
    grams = stretch_hashes(data, at, at + GRAM)
    # The place in the low bits makes the first of equals the smallest.
    least, span, width = grams & ~np.uint64((1 << 28) - 1) | at.astype(np.uint64), 1, length - GRAM + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    place = (least & np.uint64((1 << 28) - 1)).astype(np.int64)
    start = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    end = np.append(start[1:], len(place)) + length - 1
    return grams[place[start]], stretch_hashes(data, start, end), start, end - start


def repeated(texts: list[bytes], length: int) -> list[tuple[int, int, int]]:
    """(text, start, end) of the stretches that `length`-byte strings cover which start at two places or more."""
    sizes = np.array([len(t) + 1 for t in texts])
    offset = np.cumsum(sizes) - sizes
    code = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64)
    code[offset + sizes - 1] = 256 + np.arange(len(texts))  # each text ends in a letter of its own
    n = len(code)
    ranks, depth = [np.append(code, -1)], 1
    while depth <= sizes.max():
        last = ranks[-1]
        beyond = np.full(n, -1)
        beyond[:max(0, n - depth)] = last[depth:n]
        key = last[:n] * (last.max() + 2) + beyond + 1
        ranks.append(np.append(np.unique(key, return_inverse=True)[1], -1))
        depth *= 2
    order = np.argsort(ranks[-1][:n])
    before = code[order - 1]  # the Burrows-Wheeler transform
    border = np.flatnonzero(before[1:] != before[:-1])  # a run ends here, the next one starts one further
    a, b = order[border], order[border + 1]
    match, x, y = np.zeros(len(a), np.int64), a.copy(), b.copy()
    for level in reversed(range(len(ranks))):
        same = (ranks[level][x] == ranks[level][y]) & (x < n) & (y < n)
        match += same << level
        x, y = np.minimum(x + (same << level), n), np.minimum(y + (same << level), n)
    long = match >= length
    start = np.concatenate([a[long], b[long]])
    text = np.searchsorted(offset, start, "right") - 1
    first = start - offset[text]
    return list(zip(text.tolist(), first.tolist(), (first + np.tile(match[long], 2)).tolist(), strict=True))


def meetings(rows: DataFrame) -> DataFrame:
    """The rows (gram, digest, ...) whose gram another row has too, with `twin`: whether one has the digest as well, and `first`: of those."""
    columns = rows.columns

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, before = None, None  # the last row, which waits for its next one, and the one before it
        for batch in batches:
            batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
            yield flagged(batch, before)[:-1].query("shared")[[*columns, "twin", "first"]]
            before = batch.iloc[-2] if len(batch) > 1 else before
            held = batch.iloc[-1:]
        if held is not None:
            yield flagged(held, before).query("shared")[[*columns, "twin", "first"]]

    def flagged(batch: pd.DataFrame, before: pd.Series | None) -> pd.DataFrame:
        gram, digest = batch["gram"].to_numpy(), batch["digest"].to_numpy()
        as_before = np.concatenate([[before is not None and before["gram"] == gram[0]], gram[1:] == gram[:-1]])
        twin_before = as_before & np.concatenate([[before is not None and before["digest"] == digest[0]], digest[1:] == digest[:-1]])
        return batch.assign(shared=as_before | np.append(as_before[1:], False), twin=twin_before | np.append(twin_before[1:], False), first=~twin_before)

    kinds = ", ".join(f"{c} {t}" for c, t in rows.dtypes)
    return rows.repartition("gram").sortWithinPartitions("gram", "digest").mapInPandas(meet, f"{kinds}, twin boolean, first boolean")


def repeated_stretches(texts: DataFrame, length: int = 200) -> DataFrame:
    """(row_id, start, end) of stretches of texts (row_id, data) that lie in repeated strings; stretches may overlap."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                parts = [(r, *segments(np.frombuffer(d, np.uint8), length)) for r, d in batch.iloc[at:at + 200][["row_id", "data"]].itertuples(index=False)]
                gram, digest, start, size = (np.concatenate([p[i] for p in parts]) for i in range(1, 5))
                yield pd.DataFrame({"gram": gram.view(np.int64), "digest": digest.view(np.int64), "row_id": np.repeat(
                    np.array([p[0] for p in parts]), [len(p[1]) for p in parts]), "start": start.astype(np.int32), "size": size.astype(np.int32)})

    met = stored(meetings(texts.mapInPandas(cut, "gram long, digest long, row_id long, start int, size int")), "segments")
    whole = met.where("twin").select("row_id", "start", (F.col("start") + F.col("size")).alias("end"))
    groups = met.where("first").groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    one_each = met.where("first").join(groups, "gram").select("gram", "n", "row_id", "start", "size")
    bytes_ = stored(one_each.join(texts, "row_id").select(
        "gram", "n", "row_id", "start", F.expr("substring(data, start + 1, size)").alias("data")), "segment-bytes")

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for gram, group in batch.groupby("gram", sort=False):
                if size > INDEX_BYTES and gram != held[-1]["gram"].iloc[0]:
                    yield marks(pd.concat(held))
                    held, size = [], 0
                held.append(group)
                size += int(group["data"].str.len().sum())
        if held:
            yield marks(pd.concat(held))

    def marks(rows: pd.DataFrame) -> pd.DataFrame:
        found = np.array(repeated(rows["data"].tolist(), length), np.int64).reshape(-1, 3)
        start = rows["start"].to_numpy()[found[:, 0]]
        return pd.DataFrame({"row_id": rows["row_id"].to_numpy()[found[:, 0]], "start": start + found[:, 1], "end": start + found[:, 2]})

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row_id, start, data in batch[["row_id", "start", "data"]].itertuples(index=False):
                at = np.arange(len(data) - length + 1)
                found = stretch_hashes(np.frombuffer(data, np.uint8), at, at + length).view(np.int64)
                yield pd.DataFrame({"gram": found, "digest": found, "row_id": row_id, "start": start + at})

    indexed = bytes_.where(F.col("n") <= MOST_SEGMENTS).repartition("gram").sortWithinPartitions("gram").mapInPandas(
        index, "row_id long, start int, end int")
    # A k-gram may stand in a large share of all texts. Its strings are then spread by their own hashes.
    spread = meetings(bytes_.where(F.col("n") > MOST_SEGMENTS).mapInPandas(strings, "gram long, digest long, row_id long, start int")).select(
        "row_id", "start", (F.col("start") + length).alias("end"))
    return whole.unionAll(indexed).unionAll(spread)


def without_repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """Each document without the bytes that lie in a string of `length` bytes which also starts anywhere else.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes),
    kept_sha256 and kept, the bytes that stay. Texts are UTF-8; NULL counts as
    empty. Strings never go on into another document, and a repeated row counts
    as a second place for all its strings.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    texts = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row_id"), data.alias("data"))
    found = repeated_stretches(texts.select("row_id", "data"), length)
    spans = found.groupBy("row_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, stretches in batch.itertuples(index=False):
                kept, end, removed, runs = [], 0, 0, 0
                for s in sorted((x["start"], x["end"]) for x in stretches) if stretches is not None else ():
                    runs += s[0] > end or not removed
                    kept.append(text[end:s[0]])
                    removed += max(0, s[1] - max(end, s[0]))
                    end = max(end, s[1])
                kept = b"".join([*kept, text[end:]])
                rows.append((doc_id, len(text), removed, runs, hashlib.sha256(kept).hexdigest(), kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]).astype({"doc_id": "Int64"})

    return texts.join(spans, "row_id", "left").select("doc_id", "data", "spans").mapInPandas(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
