"""Token ids in Simple-8b words.

A word has 64 bits: 4 select how many ids it holds and how wide each is, and
60 hold the ids. Selector 15 marks an id of more than 60 bits, which lies in a
list of its own. Ids are packed in blocks of `BLOCK`, whose first words are
listed, so that all blocks can be packed at once and read apart.

A file holds frames one after another, with a zero byte after each. A frame is

    magic "S8BT", then 32-bit sizes: documents, blocks, words, escapes
    documents x 64-bit doc_id, documents x 64-bit number of ids
    blocks x 32-bit first word, words x 64 bits, escapes x 64 bits
    32-bit CRC of all the above

all little-endian. The ids of a document run on from those of the one before.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, compress, count, islice, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberlens.llm.scratch import read_files, write_frames

MAGIC = b"S8BT"
BLOCK = 256
#: Ids in a word, and bits of each, by selector. Selector 0 is a run of zeros, 15 an escape.
COUNTS = np.array([240, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1], np.int64)
WIDTHS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 64], np.int64)
ESCAPE = 15
SELECTOR = {int(n): s for s, n in enumerate(COUNTS[:ESCAPE])}
FRAME_IDS = 1 << 20


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word of each block, words, escapes) of unsigned 64-bit ids."""
    n = len(ids)
    if not n:
        return np.zeros(0, np.uint32), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    ids = ids.astype(np.uint64)
    blocks = -(-n // BLOCK)
    # Bits of each id, a row for each block, with a last column that fits nowhere.
    bits = np.full((blocks, BLOCK + 1), 99, np.uint8)
    width = np.frexp(ids.astype(np.float64))[1].astype(np.uint8)
    width[ids >> np.uint64(53) != 0] += 1  # a float may have rounded these up already; one bit more still fits
    bits[:, :BLOCK].flat[:n] = np.minimum(width, 64)
    bits = bits.ravel()
    # All blocks are walked at once, a word of each at a time; of the selectors that fit, the one that holds most ids is taken.
    at = np.arange(blocks) * (BLOCK + 1)
    stop = at + np.minimum(BLOCK, n - np.arange(blocks) * BLOCK)
    starts, choices = [], []
    while len(at):
        choice = np.full(len(at), ESCAPE, np.int64)
        widest = np.zeros(len(at), np.uint8)
        for count in range(1, int(COUNTS[0]) + 1):
            widest = np.maximum(widest, bits[np.minimum(at + count - 1, stop)])
            if count in SELECTOR:
                choice[widest <= WIDTHS[SELECTOR[count]]] = SELECTOR[count]
            if int(widest.min()) * (count + 1) > 60:
                break
        starts.append(at)
        choices.append(choice)
        at = at + COUNTS[choice]
        open_ = at < stop
        at, stop = at[open_], stop[open_]
    first = np.concatenate(starts)
    order = np.argsort(first)
    first, selector = first[order], np.concatenate(choices)[order]
    first -= first // (BLOCK + 1)
    words = selector.astype(np.uint64) << np.uint64(60)
    for s in range(1, ESCAPE):
        of = np.flatnonzero(selector == s)
        for k in range(int(COUNTS[s])):
            words[of] |= ids[first[of] + k] << np.uint64(k * WIDTHS[s])
    return np.searchsorted(first, np.arange(0, n, BLOCK)).astype(np.uint32), words, ids[first[selector == ESCAPE]]


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The ids that `pack` put into words and escapes."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    count = COUNTS[selector]
    first = np.cumsum(count) - count
    ids = np.zeros(int(count.sum()), np.uint64)
    for s in range(1, ESCAPE):
        of = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(int(COUNTS[s])):
            ids[first[of] + k] = (words[of] >> np.uint64(k * WIDTHS[s])) & mask
    ids[first[selector == ESCAPE]] = escapes
    return ids


def frame(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    blocks, words, escapes = pack(ids)
    body = b"".join([
        MAGIC, np.array([len(doc_ids), len(blocks), len(words), len(escapes)], "<u4").tobytes(),
        doc_ids.astype("<i8").tobytes(), lengths.astype("<i8").tobytes(), blocks.astype("<u4").tobytes(),
        words.astype("<u8").tobytes(), escapes.astype("<u8").tobytes()])
    return body + zlib.crc32(body).to_bytes(4, "little")


def frames(data: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """(doc_ids, lengths, first words, words, escapes) of each frame of a file; ValueError where one is damaged."""
    at = 0
    while at < len(data):
        sizes = np.frombuffer(data, "<u4", 4, at + 4).astype(np.int64) if data[at:at + 4] == MAGIC and at + 20 <= len(data) else None
        end = at + 20 + int(sizes @ [16, 4, 8, 8]) if sizes is not None else 0
        if not end or zlib.crc32(memoryview(data)[at:end]).to_bytes(4, "little") != data[end:end + 4]:
            raise ValueError(f"damaged token frame at byte {at}")
        parts, at = [], at + 20
        for kind, n in zip(("<i8", "<i8", "<u4", "<u8", "<u8"), (sizes[0], *sizes), strict=True):
            parts.append(np.frombuffer(data, kind, int(n), at))
            at += parts[-1].nbytes
        yield tuple(parts)
        at = end + 5


class Sequences:
    """Sequences of ids, numbered from 0 in the order in which they came."""

    def __init__(self):
        self.ends = np.zeros(1, np.int64)
        self.ids = np.zeros(0, "<u4")

    def __len__(self) -> int:
        return len(self.ends) - 1

    def add(self, lengths: np.ndarray, ids: np.ndarray) -> None:
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(lengths))
        self.ids = np.append(self.ids, ids)

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(lengths, ids) of the sequences with these numbers, one after another."""
        first, end = self.ends[numbers], self.ends[numbers + 1]
        lengths = end - first
        at = np.repeat(end - np.cumsum(lengths), lengths)
        at += np.arange(len(at))
        return lengths, self.ids[at]


class CachedTokenizer:
    """Ids of whole texts by a byte-level BPE of the tokenizers library.

    Such a tokenizer splits a text before each word and encodes each part by
    itself, so parts met before are looked up. It also splits between letters and
    what is neither letter nor digit. A text that spells out one of the
    tokenizer's added tokens is encoded as a whole, since it is cut there first.

    Parts not met again while `KEPT` others were are forgotten.
    """

    SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    PART = re.compile(rf" ?[A-Za-zÀ-ÖØ-öø-ÿ]++\b| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
    KEPT = 300_000
    AT_ONCE = 256  # the tokenizer's results take far more memory than their ids; so few stay in the processor's cache

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known, self.ids = self.nothing()
        self.older, self.older_ids = self.nothing()

    @staticmethod
    def nothing() -> tuple[dict[str, int], Sequences]:
        """Parts with their numbers, and their ids by number. A part looked up for the first time gets the next number."""
        return defaultdict(count().__next__), Sequences()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.known) > self.KEPT:
            self.older, self.older_ids = self.known, self.ids
            self.known, self.ids = self.nothing()
        # Each text's parts are numbered at once, so that few of them are in memory.
        number = self.known.__getitem__
        parts = [np.fromiter(map(number, [t] if any(a in t for a in self.added) else self.PART.findall(t)), np.int64) for t in texts]
        self.learn()
        lengths, ids = self.ids.take(np.concatenate([np.zeros(0, np.int64), *parts]))
        ends = np.append(0, np.cumsum(lengths))[np.cumsum([0, *map(len, parts)])]
        return [ids[a:b] for a, b in pairwise(ends.tolist())]

    def learn(self) -> None:
        """Add the ids of the parts that have a number but no ids yet."""
        new = list(islice(reversed(self.known), len(self.known) - len(self.ids)))[::-1]
        before = np.array([self.older.pop(p, -1) for p in new], np.int64)
        again = before >= 0
        unknown = list(compress(new, ~again))
        lengths, ids = [], [np.zeros(0, "<u4")]
        for at in range(0, len(unknown), self.AT_ONCE):
            each = [e.ids for e in self.tokenizer.encode_batch_fast(unknown[at:at + self.AT_ONCE], add_special_tokens=False)]
            lengths += map(len, each)
            ids.append(np.fromiter(chain.from_iterable(each), "<u4"))
        found = Sequences()
        found.add(np.array(lengths, np.int64), np.concatenate(ids))
        found.add(*self.older_ids.take(before[again]))
        self.ids.add(*found.take(np.where(again, len(unknown) + np.cumsum(again), np.cumsum(~again)) - 1))


@functools.lru_cache(2)
def tokenizer_at(path: str) -> CachedTokenizer:
    return CachedTokenizer(path)


def write_token_files(documents: DataFrame, tokenizer: str, path: str, end_id: int = 0, frames_per_file: int = 16) -> None:
    """Encode every text, append end_id, and write the ids to files in ascending order of doc_id.

    A NULL text counts as an empty one; rows without a doc_id are left out, as
    the files have no place for them. Repeated rows are all written.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = tokenizer_at(tokenizer)
        docs, ids, held = [], [], 0
        for batch in batches:
            for at in range(0, len(batch), 1024):
                texts = batch["text"].iloc[at:at + 1024].fillna("").tolist()
                docs += batch["doc_id"].iloc[at:at + 1024].tolist()
                new = [np.append(x, np.uint32(end_id)) for x in coder.encode(texts)]
                ids += new
                held += sum(map(len, new))
                if held >= FRAME_IDS:
                    yield pd.DataFrame({"frame": [frame(np.array(docs), np.array(list(map(len, ids))), np.concatenate(ids))]})
                    docs, ids, held = [], [], 0
        if docs:
            yield pd.DataFrame({"frame": [frame(np.array(docs), np.array(list(map(len, ids))), np.concatenate(ids))]})

    ordered = (documents.select("doc_id", "text").where("doc_id IS NOT NULL")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    write_frames(ordered.mapInPandas(encode, "frame binary"), path, frames_per_file)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """A row per document of the files: doc_id, start, n_tokens, ids_crc32, and on request its ids.

    start counts the ids of all documents before it.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, data in zip(batch["path"], batch["content"], strict=True):
                start = 0
                for docs, lengths, _, words, escapes in frames(data):
                    ids = unpack(words, escapes)
                    ids, ends = ids.astype("<u4" if not len(ids) or ids.max() < 1 << 32 else "<u8"), np.cumsum(lengths)
                    each = [ids[e - n:e] for e, n in zip(ends, lengths, strict=True)]
                    out = pd.DataFrame({"file": name, "doc_id": docs, "file_start": start + ends - lengths, "n_tokens": lengths,
                                        "ids_crc32": [zlib.crc32(x.tobytes()) for x in each]})
                    start += int(ends[-1])
                    yield out.assign(ids=[x.astype(np.int64) for x in each]) if with_ids else out

    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, data in zip(batch["path"], batch["content"], strict=True):
                heads = [(docs.min(), docs.max(), lengths.sum()) for docs, lengths, *_ in frames(data)]
                first, last, n = zip(*heads, strict=True)
                yield pd.DataFrame({"file": [name], "first": [min(first)], "last": [max(last)], "n": [sum(n)]})

    files = read_files(spark, path)
    rows = files.mapInPandas(
        decode, "file string, doc_id long, file_start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids)
    # This window has one row for each file; the files' ids follow the order of their documents.
    before = Window.orderBy("first", "last", "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.mapInPandas(sizes, "file string, first long, last long, n long").select(
        "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return rows.join(starts, "file").select(
        "doc_id", (F.col("before") + F.col("file_start")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)
