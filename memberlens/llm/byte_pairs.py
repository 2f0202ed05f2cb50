"""Byte-level BPE by prefixes: encoding, decoding, exact appends and re-encoding around an edit.

The BPE encoding of a string of bytes ends in exactly one token, and so does that
of each of its prefixes. A table of these last tokens is all that is needed: the
encoding is read off it from the end, more bytes only add entries, and after an
edit only entries near it change.

A token can follow the last one of a shorter prefix if merging would leave the two
beside each other. Of all tokens that end at a place exactly one does. Texts are
first cut by the vocabulary's split pattern, and each match has a table of its own.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: White space as the pattern means it; the C1 separators that Python counts too are none.
SPACE = r"\t-\r \x85\xa0  -     　"
SPLIT = rf"'s|'t|'re|'ve|'m|'ll|'d| ?{{letter}}+| ?{{digit}}+| ?{{other}}+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
#: Letters and digits below U+0100. Texts of these and of common quotes and dashes are split by the faster `re`.
LETTERS, DIGITS = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾"
LATIN = re.compile(SPLIT.format(letter=f"[{LETTERS}]", digit=f"[{DIGITS}]", other=f"[^{SPACE}{LETTERS}{DIGITS}]"))
NOT_LATIN = re.compile(r"[^\x00-\xff‐-‧‰-›]")
#: No match depends on more characters than these after its end.
LOOKAHEAD = 3
#: So many matches and pairs of tokens are kept by a worker, some 60 MB.
KEPT = 200_000


@functools.lru_cache(1)
def any_script():
    import regex

    return regex.compile(SPLIT.format(letter=r"\p{L}", digit=r"\p{N}", other=rf"[^{SPACE}\p{{L}}\p{{N}}]"))


def split(text: str) -> list[str]:
    """The matches of the split pattern, which together are the text."""
    return (any_script() if NOT_LATIN.search(text) else LATIN).findall(text)


class BytePairs:
    """A vocabulary of byte strings by rank; the rank is the id, and lower ranks merge first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = {i: token for token, i in ranks.items()}
        self.size = {i: len(token) for token, i in ranks.items()}
        #: For each token the (token, rank that ends it) at its right and left edge while it is merged, from the whole inwards.
        self.right: dict[int, list[tuple[bytes, float]]] = {}
        self.left: dict[int, list[tuple[bytes, float]]] = {}
        for token, i in sorted(ranks.items(), key=lambda x: x[1]):
            self.right[i] = self.left[i] = [(token, np.inf)]
            for at in range(1, len(token)):
                a, b = ranks.get(token[:at], i), ranks.get(token[at:], i)
                if a < i and b < i and self.beside(a, b, i):
                    self.right[i] = [(token, np.inf), (token[at:], i), *self.right[b][1:]]
                    self.left[i] = [(token, np.inf), (token[:at], i), *self.left[a][1:]]
                    break
        self.build()
        self.pairs: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> BytePairs:
        """The vocabulary of a file with a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def build(self) -> None:
        """An automaton that names all tokens ending at a byte: next bytes, the longest proper suffix, and of those the longest token."""
        self.next: list[dict[int, int]] = [{}]
        self.token = [-1]
        for token, i in self.ranks.items():
            node = 0
            for byte in token:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                    self.token.append(-1)
                node = self.next[node][byte]
            self.token[node] = i
        self.fail, self.shorter = [0] * len(self.next), [0] * len(self.next)
        level = list(self.next[0].values())
        while level:
            for node in level:
                for byte, child in self.next[node].items():
                    at = self.fail[node]
                    while at and byte not in self.next[at]:
                        at = self.fail[at]
                    self.fail[child] = to = self.next[at].get(byte, 0)
                    self.shorter[child] = to if self.token[to] >= 0 else self.shorter[to]
            level = [child for node in level for child in self.next[node].values()]

    def beside(self, a: int, b: int, before: float = np.inf) -> bool:
        """Whether merges of ranks below `before` leave a and b as they are when they stand side by side.

        They don't if a part at a's right edge and one at b's left edge form a
        token that merges before either part is used up. Of equal merges the left one comes first.
        """
        ranks = self.ranks
        for x, x_ends in self.right[a]:
            for y, y_ends in self.left[b]:
                merged = ranks.get(x + y)
                if merged is not None and merged < before and merged < x_ends and merged <= y_ends:
                    return False
        return True

    def extend(self, last: list[int], nodes: list[int], data: bytes) -> None:
        """Add entries to the tables of data's prefixes until they cover it: each one's last token and the automaton's node."""
        following, fail, shorter, token, size, pairs = self.next, self.fail, self.shorter, self.token, self.size, self.pairs
        node = nodes[-1]
        for end in range(len(last), len(data) + 1):
            byte = data[end - 1]
            while node and byte not in following[node]:
                node = fail[node]
            node = following[node].get(byte, 0)
            at = node if token[node] >= 0 else shorter[node]
            while True:
                new = token[at]
                start = end - size[new]
                if not start:
                    break
                pair = last[start] << 32 | new
                fits = pairs.get(pair)
                if fits is None:
                    if len(pairs) > KEPT:
                        pairs.clear()
                    fits = pairs[pair] = self.beside(last[start], new)
                if fits:
                    break
                at = shorter[at]
            last.append(new)
            nodes.append(node)

    def tokens(self, last: list[int]) -> list[int]:
        """The encoding that a table of last tokens stands for."""
        ids, end = [], len(last) - 1
        while end:
            ids.append(last[end])
            end -= len(self.bytes[last[end]])
        return ids[::-1]

    def encode_parts(self, parts: set[str]) -> Iterator[tuple[str, bytes]]:
        """(part, ids as little-endian unsigned 32-bit integers). Neighbours in order share the tables of what they begin with."""
        last, nodes, before = [-1], [0], b""
        for data, part in sorted((part.encode("utf-8", "replace"), part) for part in parts):
            whole = self.ranks.get(data)
            if whole is None:
                same = 0
                for a, b in zip(before, data):
                    if a != b:
                        break
                    same += 1
                del last[same + 1:], nodes[same + 1:]
                self.extend(last, nodes, data)
                before = data
            yield part, np.array(self.tokens(last) if whole is None else [whole], "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text. Matches not met again while KEPT others were are forgotten."""
        parts = [split(t) for t in texts]
        if len(self.known) > KEPT:
            self.older, self.known = self.known, {}
        new = set(chain.from_iterable(parts)).difference(self.known)
        again = {p for p in new if p in self.older}
        self.known.update(zip(again, map(self.older.__getitem__, again)))
        self.known.update(self.encode_parts(new - again))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, p)), "<u4") for p in parts]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids.tolist()))


class EncodedText:
    """A text and its encoding, which follow appends and edits without being made anew."""

    def __init__(self, coder: BytePairs, text: str = ""):
        self.coder, self.text = coder, ""
        self.parts: list[tuple[int, bytes, list[int], list[int]]] = []  # start in the text, bytes, the tables of their prefixes
        self.replace(0, 0, text)

    def replace(self, start: int, end: int, new: str) -> int:
        """Put `new` in place of the characters from start to end; returns how many bytes were encoded for it.

        Matches that end well before the edit stay. The split goes on from there
        until it meets a match that began at the same place before, from where all stays as it was.
        """
        text = self.text[:start] + new + self.text[end:]
        shift = len(text) - len(self.text)
        ends = [part[0] for part in self.parts[1:]] + [len(self.text)]
        kept = 0
        while kept < len(self.parts) and ends[kept] + LOOKAHEAD <= start:
            kept += 1
        at = self.parts[kept][0] if kept < len(self.parts) else len(self.text) if self.parts and kept else 0
        later = {begin + shift: i for i, (begin, *_) in enumerate(self.parts) if begin >= end}
        fresh, work = [], 0
        pattern = any_script() if NOT_LATIN.search(text) else LATIN
        while at < len(text) and at not in later:
            match = pattern.match(text, at)
            data = match[0].encode("utf-8", "replace")
            last, nodes, same = [-1], [0], 0
            if not fresh and kept < len(self.parts):  # the first match may share its beginning with the old one
                _, old, *tables = self.parts[kept]
                while same < min(len(old), len(data)) and old[same] == data[same]:
                    same += 1
                last, nodes = (t[:same + 1] for t in tables)
            self.coder.extend(last, nodes, data)
            work += len(data) - same
            fresh.append((at, data, last, nodes))
            at = match.end()
        rest = [(begin + shift, *part) for begin, *part in self.parts[later[at]:]] if at in later else []
        self.parts = self.parts[:kept] + fresh + rest
        self.text = text
        return work

    def append(self, more: str) -> int:
        return self.replace(len(self.text), len(self.text), more)

    @property
    def ids(self) -> list[int]:
        return [i for _, _, last, _ in self.parts for i in self.coder.tokens(last)]


@functools.lru_cache(2)
def coder_at(path: str) -> BytePairs:
    return BytePairs.load(path)


def encode_documents(documents: DataFrame, vocabulary: str, with_ids: bool = False) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256), and on request the ids of every text.

    The first digest is of the ids as little-endian unsigned 32-bit integers, the
    second of the bytes that they decode to. A NULL text counts as empty;
    repeated rows and rows without a doc_id each give a row.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = coder_at(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.iloc[at:at + 500]
                ids = coder.encode(rows["text"].fillna("").tolist())
                out = pd.DataFrame({
                    "doc_id": rows["doc_id"].astype("Int64"), "n_tokens": list(map(len, ids)),
                    "ids_sha256": [hashlib.sha256(x.tobytes()).hexdigest() for x in ids],
                    "decoded_sha256": [hashlib.sha256(coder.decode(x)).hexdigest() for x in ids]})
                yield out.assign(ids=[x.astype(np.int64) for x in ids]) if with_ids else out

    return documents.select("doc_id", "text").mapInPandas(
        encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<long>" * with_ids)
