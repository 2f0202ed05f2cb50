"""Prepare a corpus for training: filter, de-duplicate, decontaminate, redact and encode documents.

Each stage takes what the one before it kept, and all but the last return the
columns of the documents. `run` applies them to a folder of tables.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm import decontamination, pieces, secret_scan, shingle_join, toxicity
from memberlens.llm.queries import TOXIC, table, tokenizer_file
from memberlens.llm.scratch import stored


#: Texts are long, so fewer of them than Spark's 10,000 rows go to a Python worker at once.
ROWS_AT_ONCE = 1000


def in_short_batches(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """The stage in a session that hands rows to Python workers in batches of ROWS_AT_ONCE at most."""

    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > ROWS_AT_ONCE:
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)
        return stage(spark, docs, sf_dir)

    return run_stage


@in_short_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model of the folder's labels takes for toxic."""
    labels = table(spark, sf_dir, "labels")
    model = toxicity.fit(toxicity.labelled_documents(docs, labels), documents=docs, labels=labels)
    return docs.where(model.score(F.col("text")) < TOXIC)


@in_short_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep of each group of near duplicates the document with the smallest doc_id."""
    return shingle_join.one_of_each(docs)


@in_short_batches
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the folder's benchmark."""
    return decontamination.without_leaks(docs, table(spark, sf_dir, "benchmark"))


@in_short_batches
def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; n_chars follows the new text."""
    model = secret_scan.fit(secret_scan.labelled_strings(docs))
    found = secret_scan.scan(docs.select(F.struct("*").alias("document"), "text"), model)
    text = secret_scan.redacted(F.col("text"), F.concat(*secret_scan.KINDS, "random"))
    changed = {"text": text, "n_chars": F.when(text != F.col("text"), F.length(text)).otherwise(F.col("document.n_chars"))} if (
        "n_chars" in docs.columns) else {"text": text}
    return found.select(*[changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


@in_short_batches
def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The ids of every text by a SentencePiece model."""
    return pieces.encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents. Each one's result is written before the next one reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
