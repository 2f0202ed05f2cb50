"""Phrases, spelling variants and byte-level BPE against plain versions of the same rules."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from memberlens.llm import byte_pairs, collocations, spellings

SCHEMA = "doc_id long, text string, lang string, word string"


def one_letter_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if a == b or len(b) > len(a) + 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + 1:] == b[at + 1:] if len(a) == len(b) else a[at:] == b[at + 1:]


# ---- spelling variants --------------------------------------------------------------------------

def test_index_finds_all_words_one_letter_apart():
    rng = random.Random(5)
    for _ in range(100):
        words = list({"".join(rng.choice("ab") for _ in range(rng.randint(3, 7))) for _ in range(rng.randint(1, 40))})
        size = np.array(list(map(len, words)))
        i, j = spellings.one_letter_apart(words, size, size // 2)
        want = {(a, b) for a, x in enumerate(words) for b, y in enumerate(words)
                if len(y) >= len(x) and one_letter_apart(x, y) and x[len(x) - len(x) // 2:] == y[len(y) - len(x) // 2:]}
        assert set(zip(i.tolist(), j.tolist())) == want and len(i) == len(want)


@pytest.mark.parametrize("per_index", [5, 100_000])
def test_spelling_variants_equal_a_comparison_of_all_words(spark, per_index):
    rng = random.Random(1)
    base = ["absolute", "aaaaaaa", "Éclairage", "straßenbahn"]
    texts = [None, "", "short", "a" * 5000 + " " + "a" * 5001]
    for _ in range(250):
        word = list(rng.choice(base))
        if rng.random() < 0.5:
            at = rng.randrange(len(word))
            word[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "é", "X"])
        texts.append(" ".join(["".join(word)] * rng.choice([1, 2, 30])) + ", " + "a" * 5000)
    texts.append("a" * 5001)
    got = {r.word: r for r in spellings.with_forms(spellings.vocabulary(
        spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], SCHEMA)), words_per_index=per_index).collect()}
    lower = {i: i + 32 for i in range(65, 91)}
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    forms, near = {}, {}
    for w, n in counts.items():
        near[w] = sorted((-counts[x], x) for x in counts if one_letter_apart(w, x))
        forms[w] = near[w][0][1] if near[w] and -near[w][0][0] >= 10 * n else None
    assert got.keys() == counts.keys()
    for w, r in got.items():
        root = w
        while forms[root]:
            root = forms[root]
        assert (r.n, r.form, r.root, r.n_near, r.form_n) == (counts[w], forms[w], root, len(near[w]), counts.get(forms[w]))
    assert any(forms.values())


def test_empty_vocabulary(spark):
    assert spellings.with_forms(spellings.vocabulary(spark.createDataFrame([], SCHEMA))).count() == 0


# ---- collocations -------------------------------------------------------------------------------

def plain_collocations(rows, least, most):
    counts, totals = {}, Counter()
    for _, text, lang, _ in rows:
        f = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            f.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in frequent.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(rows)[:most], 1)]
    return sorted(out)


def test_collocations_equal_a_plain_count(spark):
    rng = random.Random(3)
    words = ["the", "The", "of", "new", "york", "city", "é", "ÉA", "x\x01", "x", "\x00"]
    rows = [(i, "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", " , "]) for _ in range(rng.randint(0, 60))),
             rng.choice(["en", "de", None]), "clash") for i in range(150)]
    rows += [(None, "new york city hall! " * 40, "en", None), (7, None, "en", None), (8, "", "fr", None), (8, "new york", "und", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for bits, size in ((collocations.BITS, collocations.SLICE), (1 << 15, 50)):  # hashes that all collide, and tiny slices, change nothing
        got = collocations.collocations(docs, least=4, most=40, bits=bits, slice_bytes=size)
        assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 4, 40)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def test_collocations_of_nothing(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


# ---- byte-level BPE -----------------------------------------------------------------------------

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def coder():
    return byte_pairs.BytePairs.load(VOCABULARY)


@pytest.fixture(scope="module")
def library():
    import tiktoken

    with open(VOCABULARY, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_text(rng: random.Random, longest: int) -> str:
    return "".join(rng.choice("aabbe 'srtll\n\t  1²é中ж\x1c\x85\xa0.,!’ſ\U0001F600　") for _ in range(rng.randint(0, longest)))


def test_ids_equal_the_library(coder, library):
    rng = random.Random(1)
    texts = [odd_text(rng, 30) for _ in range(3000)] + ["a" * n + "ba" * (n % 7) for n in range(200)] + ["<|endoftext|>", ""]
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        assert ids.tolist() == library.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()


def test_appends_and_edits_equal_encoding_anew(coder, library):
    rng = random.Random(2)
    for _ in range(300):
        text = byte_pairs.EncodedText(coder, odd_text(rng, 60))
        for _ in range(4):
            start = rng.randint(0, len(text.text))
            text.replace(start, rng.randint(start, min(len(text.text), start + 5)), odd_text(rng, 5))
            text.append(rng.choice(["'re", " ab", "e", ""]))
            assert text.ids == library.encode_ordinary(text.text)
    long = byte_pairs.EncodedText(coder, "some words and more " * 5000)
    assert long.replace(50_000, 50_001, "x") < 50


def test_documents_with_odd_rows(spark, coder, library):
    rows = [(1, None, None, "x"), (1, "", "en", None), (None, "Ä text", "de", ""), (2, "long words " * 20_000, None, None), (2, "same", "", ""), (2, "same", "", "")]
    got = byte_pairs.encode_documents(spark.createDataFrame(rows, SCHEMA), VOCABULARY).collect()
    want = []
    for doc_id, text, *_ in rows:
        ids = np.array(library.encode_ordinary(text or ""), "<u4")
        want.append((doc_id, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert byte_pairs.encode_documents(spark.createDataFrame([], SCHEMA), VOCABULARY).count() == 0
