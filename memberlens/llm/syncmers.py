"""Document fingerprints from closed syncmers.

A closed syncmer is a k-mer whose smallest inner s-mer lies at its first or
last place. Whether a k-mer is one depends on its own characters alone, so an
edit moves no anchor outside the k characters around it, and each window of
2k - s characters has an anchor unless all its s-mers tie.

The anchors' hashes are dealt into `SLOTS` slots and each slot keeps its
smallest; slots left empty borrow from the next one. The share of equal slots
estimates the Jaccard similarity of two texts' anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

K, S = 12, 5
SLOTS = 128
ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values with their bits spread over all places."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def hashes(codes: np.ndarray, k: int) -> np.ndarray:
    """The hash of each run of k codes."""
    out = np.zeros(max(0, len(codes) - k + 1), np.uint64)
    for i in range(k):
        out = out * ODD + codes[i:len(codes) - k + 1 + i]
    return mixed(out)


def anchors(text: str, k: int = K, s: int = S) -> tuple[np.ndarray, np.ndarray]:
    """(positions, hashes) of the text's closed syncmers; a text of fewer than k characters has none."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if len(codes) < k:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    inner, width = hashes(codes, s), k - s + 1
    least, span = inner, 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    at = np.flatnonzero((inner[:len(least)] == least) | (inner[width - 1:] == least))
    picked = np.zeros(len(at), np.uint64)
    for i in range(k):
        picked = picked * ODD + codes[at + i]
    return at, mixed(picked)


def sketch(text: str) -> str:
    """The fingerprint, 4 hexadecimal digits for each slot. Texts of fewer than K characters are hashed as a whole."""
    _, found = anchors(text)
    if not len(found):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        found = hashes(codes, len(codes)) if len(codes) else np.zeros(1, np.uint64)
    slots = np.full(SLOTS, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(slots, (found % np.uint64(SLOTS)).astype(np.int64), found // np.uint64(SLOTS))
    full = np.flatnonzero(slots != np.iinfo(np.uint64).max)
    source = full[np.searchsorted(full, np.arange(SLOTS)) % len(full)]
    borrowed = mixed(slots[source] + (np.arange(SLOTS) - source).astype(np.uint64) % np.uint64(SLOTS) * ODD)
    return (borrowed & np.uint64(0xFFFF)).astype(">u2").tobytes().hex()


@F.pandas_udf(StringType())
def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The fingerprint of a text column. Equal texts have equal ones; NULL counts as an empty text."""
    for texts in batches:
        yield pd.Series([sketch(t or "") for t in texts], dtype=object)


def likeness(a: Column, b: Column) -> Column:
    """The share of slots that two fingerprints have in common: 0 to 1, and 1 for equal ones."""
    same = F.aggregate(F.sequence(F.lit(0), F.lit(SLOTS - 1)), F.lit(0), lambda n, i: n + F.when(
        F.substring(a, i * 4 + 1, F.lit(4)) == F.substring(b, i * 4 + 1, F.lit(4)), 1).otherwise(0))
    return same / F.lit(float(SLOTS))


def with_anchors(documents: DataFrame, k: int = K, s: int = S) -> DataFrame:
    """(doc_id, position, anchor): every closed syncmer of every text, for matching texts by place."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                at, found = anchors(text or "", k, s)
                yield pd.DataFrame({"doc_id": pd.Series([doc_id] * len(at), dtype="Int64"), "position": at, "anchor": found.view(np.int64)})

    return documents.select("doc_id", "text").mapInPandas(find, "doc_id long, position long, anchor long")
