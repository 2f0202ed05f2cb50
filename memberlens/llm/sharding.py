"""Stable shards by jump consistent hashing.

A row's shard depends on its key and the number of shards alone; there is no
table of ring positions. Going from n to n + 1 shards moves about one row in
n + 1, and each of them to the new shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Multiplier of the linear congruential generator that the published algorithm steps with.
STEP = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, 0 to shards - 1, of each unsigned 64-bit key."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    jump = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = jump[moving]
        state[moving] = state[moving] * STEP + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        jump[moving] = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column of any simple type. Equal keys share a shard; so do all NULL keys."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    @F.pandas_udf("int")
    def assign(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for keys in batches:
            yield pd.Series(jump_hash(keys.to_numpy(np.int64), shards).astype(np.int32))

    return assign(F.xxhash64(key.cast("string")))


def with_slots(df: DataFrame, shard: str, order: list[str], slot: str = "slot", rows_per_bin: int = 4096) -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    Rows are numbered within small bins, which are dealt by a hash of the
    `order` columns, and each bin starts where the bins before it end. So no
    task sees a whole shard. Repeated rows get slots of their own.
    """
    bins = max(1, df.count() // rows_per_bin)
    binned = df.withColumn("_bin", F.pmod(F.xxhash64(*order), F.lit(bins)))
    before = Window.partitionBy(shard).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = binned.groupBy(shard, "_bin").count().select(
        shard, "_bin", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(shard, "_bin").orderBy(*order))
    return (binned.join(starts, [shard, "_bin"])
            .withColumn(slot, F.col("_start") + within - 1)
            .drop("_bin", "_start"))


def shard_documents(documents: DataFrame, shards: int) -> DataFrame:
    """Each document's shard, its slot there, and its shard once one more is appended.

    size is the text's length in UTF-8 bytes plus 1; a NULL text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.col("doc_id")
    placed = documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(key, shards).alias("shard"), shard_of(key, shards + 1).alias("grown_shard"))
    return with_slots(placed, "shard", ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
