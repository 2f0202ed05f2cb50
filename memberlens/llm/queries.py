"""The operators applied to a folder of tables, one function each.

Each takes a session and the folder, which holds `<table>.parquet`. Tokenizer
files are looked up in the folder that TOKENIZER_DIR names, unless given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm import byte_pairs, collocations, decontamination, pieces, repeats, secret_scan, sharding, shingle_join, token_files, toxicity, warc
from memberlens.llm.scratch import shared_folder

#: Documents with this score or more count as toxic.
TOXIC = 0.7


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_digests(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of all documents to token files and return what these hold: doc_id, start, n_tokens, ids_crc32."""
    path = shared_folder(spark, "token-files")
    token_files.write_token_files(table(spark, tables, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"), path)
    return token_files.read_token_files(spark, path)


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to WARC archives and return their records as read back, without the payloads."""
    path = shared_folder(spark, "archives")
    warc.write_archives(table(spark, tables, "pages"), path)
    return warc.read_archives(spark, path, with_payload=False).where("page_id IS NOT NULL").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def piece_ids(spark: SparkSession, tables: str, model: str | None = None) -> DataFrame:
    """Every document as ids of a SentencePiece model, with whether they decode to its text."""
    return pieces.encode_documents(table(spark, tables, "documents"), model or tokenizer_file("piece_bpe_32k.model"))


def repeated_strings_removed(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur elsewhere too."""
    return repeats.without_repeats(table(spark, tables, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def secrets_found(spark: SparkSession, tables: str) -> DataFrame:
    """The secrets in each document: counts by kind, a digest of the announced ones, and all spans as kind:start:end."""
    documents = table(spark, tables, "documents").select("doc_id", "text")
    model = secret_scan.fit(secret_scan.labelled_strings(documents))
    kinds = list(secret_scan.KINDS)
    return secret_scan.scan(documents, model).select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(F.concat_ws(",", secret_scan.in_order(*kinds)), 256).alias("base_sha256"),
        F.concat_ws(",", secret_scan.in_order(*kinds, "random")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's number of shingles and the smallest doc_id that near-duplicate links lead to."""
    return shingle_join.with_components(table(spark, tables, "documents"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for each document. A third of all doc_ids, by a hash, is held out from learning."""
    documents = table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = table(spark, tables, "labels").where(~held_out)
    model = toxicity.fit(toxicity.labelled_documents(documents, labels), documents=documents, labels=labels)
    return documents.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC).cast("int"))


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """The benchmark items that documents hold, with the place and length of the best match."""
    return decontamination.benchmark_leaks(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def document_shards(spark: SparkSession, tables: str, shards: int = 8) -> DataFrame:
    """All documents in shards by their doc_id, and where each goes when one shard is added."""
    return sharding.shard_documents(table(spark, tables, "documents"), shards)


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The phrases of two to four words that belong together most, by language."""
    return collocations.collocations(table(spark, tables, "documents"))


def byte_pair_ids(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Every document as ids of a byte-level BPE: their number, their digest and that of the text they decode to."""
    return byte_pairs.encode_documents(table(spark, tables, "documents"), vocabulary or tokenizer_file("byte_bpe_50k.tiktoken"))
