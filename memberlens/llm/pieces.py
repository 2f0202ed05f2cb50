"""Encoding and decoding with the pieces of a SentencePiece model.

An Aho-Corasick automaton over the pieces reads a text once. At each place its
output links name every piece that ends there, and a Viterbi table keeps the
best way to reach that place.

The pieces' scores mean one of two things. In a unigram model the best way has
the largest sum of scores. In a BPE model a score is the rank of a merge, and
exactly one way to cut a text follows from the merges: that in which no two
neighbours would have been merged otherwise. There, a piece extends a way only
if it stands so beside the last one, and the first that does is the right one.
Both give the ids that the SentencePiece library gives.

Characters without a piece become their bytes' pieces.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
#: No piece goes on from another character to a space, so texts are cut before spaces and each part is looked up.
PART = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: So many parts, and as many pairs of pieces, are kept by a worker; some 80 MB.
KEPT = 150_000


class PieceCoder:
    """Encodes and decodes texts by pieces, a list of (piece, score) by id; byte pieces are written <0x00> to <0xFF>."""

    def __init__(self, pieces: list[tuple[str, float] | None], merges: bool = True):
        self.merges = merges
        self.text = [p[0] if p else "" for p in pieces]
        self.score = [p[1] if p else 0.0 for p in pieces]
        self.unknown = min(self.score, default=0.0) - 10
        self.byte = {}
        self.ids = {}
        for i, p in enumerate(self.text):
            if re.fullmatch("<0x[0-9A-F]{2}>", p):
                self.byte[int(p[3:5], 16)] = i
            elif p:
                self.ids[p] = i
        self.byte_of = {i: b for b, i in self.byte.items()}
        self.build()
        if merges:
            self.find_edges()
        self.beside: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> PieceCoder:
        """The pieces of a .model file. Scores of a BPE model are whole numbers."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        pieces = [None if special(i) else (model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]
        return cls(pieces, merges=all(p is None or p[1] == int(p[1]) for p in pieces))

    def build(self) -> None:
        """next: letters to nodes; fail: the longest proper suffix that is a node; out: the longest that is a piece."""
        self.next: list[dict[str, int]] = [{}]
        self.piece = [-1]
        for piece, i in self.ids.items():
            node = 0
            for letter in piece:
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                    self.piece.append(-1)
                node = self.next[node][letter]
            self.piece[node] = i
        self.fail, self.out = [0] * len(self.next), [0] * len(self.next)
        level = list(self.next[0].values())
        while level:
            for node in level:
                for letter, child in self.next[node].items():
                    at = self.fail[node]
                    while at and letter not in self.next[at]:
                        at = self.fail[at]
                    self.fail[child] = to = self.next[at].get(letter, 0)
                    self.out[child] = to if self.piece[to] >= 0 else self.out[to]
            level = [child for node in level for child in self.next[node].values()]

    def merged(self, text: str) -> list[str]:
        """The text's pieces by repeated merges: of all neighbours that form a piece, the best, and the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            best = max(((self.score[i], -k) for k in range(len(parts) - 1) if (i := self.ids.get(parts[k] + parts[k + 1], -1)) >= 0), default=None)
            if best is None:
                break
            k = -best[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def find_edges(self) -> None:
        """For each piece, the parts at its right and left edge while it is merged, each with the score of the merge that uses it up."""
        self.right = {i: [(p, -np.inf)] for p, i in self.ids.items()}
        self.left = dict(self.right)
        # Runs of spaces may share one score; what they merge to doesn't follow from their edges.
        shared = Counter(self.score[i] for i in self.ids.values())
        self.tied = {i for p, i in self.ids.items() if len(p) > 1 and shared[self.score[i]] > 1}
        before = lambda part, i: len(part) == 1 or self.score[self.ids[part]] > self.score[i]  # single characters are there from the start
        for piece, i in sorted(self.ids.items(), key=lambda x: -self.score[x[1]]):
            for at in range(1, len(piece)):
                a, b = self.ids.get(piece[:at]), self.ids.get(piece[at:])
                if a is not None and b is not None and before(piece[:at], i) and before(piece[at:], i) and self.stay(a, b, self.score[i]):
                    self.right[i] = [(piece, -np.inf), (piece[at:], self.score[i]), *self.right[b][1:]]
                    self.left[i] = [(piece, -np.inf), (piece[:at], self.score[i]), *self.left[a][1:]]
                    break

    def stay(self, a: int, b: int, above: float = -np.inf) -> bool:
        """Whether merges with scores above a bound leave these pieces beside each other. Of equal merges the left one comes first."""
        for x, x_ends in self.right[a]:
            for y, y_ends in self.left[b]:
                merged = self.ids.get(x + y)
                if merged is not None and self.score[merged] > max(x_ends, above) and self.score[merged] >= y_ends:
                    return False
        return True

    def fits(self, last: int, piece: int) -> bool:
        pair = last << 32 | piece
        found = self.beside.get(pair)
        if found is None:
            if len(self.beside) > KEPT:
                self.beside.clear()
            if last in self.tied or piece in self.tied:
                a, b = self.text[last], self.text[piece]
                found = self.merged(a + b) == [a, b]
            else:
                found = self.stay(last, piece)
            self.beside[pair] = found
        return found

    def segments(self, parts: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """(part, ids as 32-bit integers) for parts of texts, each read once. Neighbours in order share what they begin with."""
        following, fail, out, piece, text = self.next, self.fail, self.out, self.piece, self.text
        # For each place in the part: the piece that ends there, -1 for a character without one; the best score; the automaton's node.
        last, score, nodes, before = [-1], [0.0], [0], ""
        for part in sorted(parts):
            same = 0
            for x, y in zip(before, part):
                if x != y:
                    break
                same += 1
            del last[same + 1:], score[same + 1:], nodes[same + 1:]
            before, node = part, nodes[-1]
            for end in range(same + 1, len(part) + 1):
                letter = part[end - 1]
                while node and letter not in following[node]:
                    node = fail[node]
                node = following[node].get(letter, 0)
                at = node if piece[node] >= 0 else out[node]
                ends, best = -1, None
                while at:
                    i = piece[at]
                    start = end - len(text[i])
                    if self.merges:
                        if not start or last[start] < 0 or self.fits(last[start], i):
                            ends = i
                            break
                    elif best is None or score[start] + self.score[i] > best:
                        best, ends = score[start] + self.score[i], i
                    at = out[at]
                last.append(ends)
                score.append(score[end - 1] + self.unknown if ends < 0 else best or 0.0)
                nodes.append(node)
            ids, end = [], len(part)
            while end:
                if last[end] >= 0:
                    ids.append(last[end])
                    end -= len(text[last[end]])
                else:
                    ids += [self.byte[b] for b in reversed(part[end - 1].encode("utf-8", "replace"))]
                    end -= 1
            yield part, np.array(ids[::-1], np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text. A space is put before it first, as the library does; an empty text has none.

        Parts not met again while KEPT others were are forgotten.
        """
        parts = [PART.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > KEPT:
            self.older, self.known = self.known, {}
        new = set(chain.from_iterable(parts)).difference(self.known)
        again = {p: self.older[p] for p in new if p in self.older}
        self.known.update(again)
        self.known.update(self.segments(new.difference(again)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, p)), np.int32) for p in parts]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for."""
        pieces, byte_of = self.text, self.byte_of
        if byte_of and not byte_of.keys().isdisjoint(ids := ids.tolist()):
            text = b"".join(bytes([byte_of[i]]) if i in byte_of else pieces[i].encode() for i in ids).decode("utf-8", "replace")
        else:
            text = "".join(map(pieces.__getitem__, ids))
        return text.replace(SPACE, " ")[1:]


@functools.lru_cache(2)
def coder_at(path: str) -> PieceCoder:
    return PieceCoder.load(path)


def encode_documents(documents: DataFrame, model: str) -> DataFrame:
    """(doc_id, piece_ids, n_pieces, decodes): every text's ids, and whether they decode to it exactly.

    A NULL text counts as empty. A text that itself holds the character that
    stands for spaces decodes to one with spaces there.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pa.default_memory_pool().release_unused()  # the worker may have done other work before
        coder = coder_at(model)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.iloc[at:at + 500]
                texts = rows["text"].fillna("").tolist()
                ids = coder.encode(texts)
                yield pd.DataFrame({"doc_id": rows["doc_id"], "piece_ids": ids, "n_pieces": list(map(len, ids)),
                                    "decodes": [coder.decode(x) == t for x, t in zip(ids, texts, strict=True)]})

    return documents.select("doc_id", "text").mapInPandas(encode, "doc_id long, piece_ids array<int>, n_pieces long, decodes boolean")
