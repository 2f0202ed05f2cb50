"""WARC archives: a writer that stores equal payloads once, and a reader that salvages damaged files.

Each record is a gzip member of its own, and a zero byte, which gzip allows as
padding, follows it. A record whose payload another page already has is a
`revisit` that names that page and repeats its digest and length.

The reader takes archives of WARC 1.0 and 1.1 from any writer. It checks each record:
the member's own CRC, the version line, the block's length and the digests that it states. After a failed check it looks for the
next place where a member, or a version line between uncompressed records,
starts and holds a valid record. What lies between is reported as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.scratch import read_files, write_frames

VERSION = b"WARC/1.1\r\n"
VERSIONS = (b"WARC/1.0\r\n", VERSION)
MEMBER = b"\x1f\x8b\x08"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payloads of fewer bytes are stored each time: a revisit record would save nothing.
LEAST_BYTES = 100
PIECE = 1 << 14
NAME = re.compile(r"<urn:page:(-?\d+)>")
RECORDS = ("record_id string, page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
           "refers_to_id string, refers_to long, payload binary, file string, gap_start long, gap_end long")
#: Archives are closed at this size.
FILE_BYTES = 1 << 26


def record(page_id: int, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    lines = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', '', url)}", "WARC-Date: 1970-01-01T00:00:00Z",
             f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return VERSION + "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def headers(lines: bytes) -> dict[str, str]:
    """Header fields by their names in lower case; a line that starts with a space goes on from the one before."""
    text = re.sub(r"\r\n[ \t]+", " ", lines.decode("utf-8", "replace"))
    return {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in text.split("\r\n")) if colon}


def digest_holds(stated: str, data: bytes) -> bool:
    """Whether data has the stated digest, such as sha1:<base32> or sha256:<hexadecimal>. Unknown kinds can't be judged and pass."""
    kind, _, value = stated.partition(":")
    kind = kind.lower().replace("-", "")
    if kind not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(kind, data).digest()
    return value.lower() == digest.hex() or value.upper().rstrip("=") == base64.b32encode(digest).decode().rstrip("=")


def page_of(name: str) -> int | None:
    found = NAME.fullmatch(name)
    return int(found[1]) if found else None


def parsed(data: bytes, at: int = 0) -> tuple[dict, int] | None:
    """The record that starts at a byte of data and the byte after it, or None where there is no sound one.

    The payload of an HTTP record is what follows its own headers, that of any
    other record the whole block. A revisit has none; its length is the one
    that its HTTP headers give. SHA-256 digests are given without their label.
    """
    head_end = data.find(b"\r\n\r\n", at) if data.startswith(VERSIONS, at) else -1
    if head_end < 0:
        return None
    head = headers(data[at + len(VERSION):head_end])
    name, size = head.get("warc-record-id", ""), head.get("content-length", "")
    if not name or not size.isdecimal():
        return None
    end = head_end + 4 + int(size)
    block, payload, http = data[head_end + 4:end], None, {}
    if data[end:end + 4] != b"\r\n\r\n" or not digest_holds(head.get("warc-block-digest", ""), block):
        return None
    if head.get("content-type", "").lower().startswith("application/http"):
        lines, _, payload = block.partition(b"\r\n\r\n")
        http = headers(lines)
    kind, digest = head.get("warc-type", "").lower(), head.get("warc-payload-digest", "")
    length = http.get("content-length", "")
    if kind == "revisit":
        payload = None
    else:
        payload = block if payload is None else payload
        # Writers differ in whether a digest is of the payload as sent in chunks or as put together.
        if "transfer-encoding" not in http and not digest_holds(digest, payload):
            return None
    refers = head.get("warc-refers-to", "")
    return {"record_id": name.strip("<>"), "page_id": page_of(name), "url": head.get("warc-target-uri", "").strip("<>") if "warc-target-uri" in head else None,
            "payload_bytes": len(payload) if payload is not None else int(length) if length.isdecimal() else None,
            "payload_digest": digest.removeprefix("sha256:") or None, "record_type": kind,
            "refers_to_id": refers.strip("<>") or None, "refers_to": page_of(refers), "payload": payload}, end + 4


def at_member(data: bytes, at: int) -> tuple[dict, int] | None:
    """The same for a gzip member; its CRC must hold and the record must fill it."""
    inflate, parts, end = zlib.decompressobj(31), [], at
    try:
        while not inflate.eof and end < len(data):  # in pieces, as what follows the member is copied
            parts.append(inflate.decompress(data[end:end + PIECE]))
            end = min(end + PIECE, len(data))
    except zlib.error:
        return None
    content = b"".join(parts)
    found = parsed(content) if inflate.eof else None
    return (found[0], end - len(inflate.unused_data)) if found and found[1] == len(content) else None


def salvaged(data: bytes) -> Iterator[dict]:
    """Every sound record of a file, and a dict with gap_start and gap_end for each damaged stretch between them."""
    at, lost = 0, None
    start = re.compile(b"|".join(map(re.escape, (MEMBER, *VERSIONS))))
    while at < len(data):
        found = at_member(data, at) if data.startswith(MEMBER, at) else parsed(data, at)
        if not found and lost is None and data[at] == 0:
            at += 1
            continue
        if found:
            if lost is not None:
                yield {"gap_start": lost, "gap_end": at}
                lost = None
            yield found[0]
            at = found[1]
            continue
        lost = at if lost is None else lost
        following = start.search(data, at + 1)
        at = following.start() if following else len(data)
    if lost is not None:
        yield {"gap_start": lost, "gap_end": len(data)}


def first_with_payload(pages: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """pages (page_id, url, payload) with the payload's digest, and in refers_to the smallest page_id that has the same payload.

    refers_to is NULL for that page itself, for payloads of fewer than
    least_bytes bytes and for rows without a page_id.
    """
    known = pages.withColumn("digest", F.sha2("payload", 256))
    shared = known.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return known.join(shared, "digest", "left").withColumn(
        "refers_to", F.when(F.col("page_id") != F.col("first"), F.col("first"))).drop("first")


def write_archives(pages: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Write a record for each row of pages (page_id, url, html), with a NULL html as an empty payload.

    Rows without a page_id are left out, as a record needs a name. Repeated
    rows are each written. A file is closed once it has file_bytes, so that any
    one fits a task of the reader.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[bytes] = []
        size = 0
        for batch in batches:
            for page_id, url, payload, digest, first in batch.itertuples(index=False):
                deflate = zlib.compressobj(5, zlib.DEFLATED, 31)
                plain = record(page_id, url or "", payload, digest, None if pd.isna(first) else int(first))
                held += (deflate.compress(plain), deflate.flush(), b"\0")
                size += sum(map(len, held[-3:]))
                if size >= file_bytes:
                    yield pd.DataFrame({"archive": [b"".join(held[:-1])]})
                    held, size = [], 0
        if held:
            yield pd.DataFrame({"archive": [b"".join(held[:-1])]})

    payloads = pages.where("page_id IS NOT NULL").select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    members = first_with_payload(payloads).select("page_id", "url", "payload", "digest", "refers_to")
    write_frames(members.mapInPandas(pack, "archive binary"), path, 1)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """A row for each sound record, and for each damaged stretch one that has only file, gap_start and gap_end."""
    names = [x.split()[0] for x in RECORDS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, data in zip(batch["path"], batch["content"], strict=True):
                rows = []
                for x in salvaged(data):
                    rows.append(x | {"file": name} if with_payload else x | {"file": name, "payload": None})
                    if len(rows) == 1000:
                        yield table(rows)
                        rows = []
                yield table(rows)

    def table(rows: list[dict]) -> pd.DataFrame:
        whole = {"page_id", "payload_bytes", "refers_to", "gap_start", "gap_end"}
        return pd.DataFrame({c: pd.Series([x.get(c) for x in rows], dtype="Int64" if c in whole else object) for c in names})

    return read_files(spark, path).mapInPandas(read, RECORDS)
