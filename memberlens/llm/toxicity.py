"""Toxicity scores from a lexicon that also matches misspelled terms.

The lexicon is learned from labelled documents: words, and the beginnings of
inflected words, that toxic documents have far more often than others. It is
kept as a trie. Each word of a text runs through the trie and a Levenshtein
automaton at once, as one automaton whose states are built when first needed.

The words around a match tell how it is used. Quotation marks and reporting
verbs lower its weight, and direct address raises it. A logistic curve turns
the sum of the weights into a score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.llm.scratch import stored

WORD = re.compile(r"\w+")
#: Characters looked at on either side of a match.
WINDOW = 40
REPORTING = re.compile(r"\b(said|says|wrote|called|quote|quoted|dit|écrit|sagte|schrieb|dijo|escribió)\b")
ADDRESS = re.compile(r"\b(you|your|youre|u|tu|toi|vous|du|dich|dein|tú|eres|usted)\b")
OPENING, CLOSING = re.compile(r"(?:^|\s)[\"'“‘«„][^\"”’»“]*$"), re.compile(r"^[^\"“‘«„]*[\"'”’»“](?:\W|$)")
#: Share of a term's weight that is left for each way it can be used, and for each wrong letter.
QUOTED, DIRECT, MISSPELLED = 0.3, 1.3, 0.6


def edits_allowed(term: str) -> int:
    """One edit from four letters on, two from twelve; none for a term that ends in *."""
    return 0 if term.endswith("*") else (len(term) >= 4) + (len(term) >= 12)


class Matcher:
    """Finds the lexicon's terms within an edit distance, where two swapped neighbours are one edit.

    A term that ends in * also matches words that go on after it, and is never matched with edits.
    A place in the trie is (node, letter): the letter of a swap that is still to come, or "".
    """

    def __init__(self, weights: dict[str, float], spelled_right: frozenset[str] = frozenset()):
        self.weights, self.spelled_right = weights, spelled_right
        self.trie: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        self.stem: list[str | None] = [None]
        self.edits = [0]  # the most edits that any term below a node allows
        for term in weights:
            node, letters = 0, term.removesuffix("*")
            allowed = edits_allowed(term)
            self.edits[0] = max(self.edits[0], allowed)
            for letter in letters:
                if letter not in self.trie[node]:
                    self.trie[node][letter] = len(self.trie)
                    self.trie.append({})
                    self.term.append(None)
                    self.stem.append(None)
                    self.edits.append(0)
                node = self.trie[node][letter]
                self.edits[node] = max(self.edits[node], allowed)
            (self.stem if term.endswith("*") else self.term)[node] = term
        self.states: dict[frozenset, State] = {}
        self.start = self.state({(0, "", 0)})

    def state(self, places: set[tuple[int, str, int]]) -> State:
        """The state for these places with their edits, to which skipped letters of terms are added."""
        best: dict[tuple[int, str], int] = {}
        todo = list(places)
        while todo:
            node, awaited, edits = todo.pop()
            if edits <= self.edits[node] and edits < best.get((node, awaited), 9):
                best[node, awaited] = edits
                if not awaited:
                    todo += [(n, "", edits + 1) for n in self.trie[node].values()]
        key = frozenset(best.items())
        if key not in self.states:
            self.states[key] = State(self, best)
        return self.states[key]

    def find(self, word: str) -> tuple[str, int] | None:
        """The term that a lower-case word stands for, and the number of edits; None if there is none."""
        state, stem = self.start, None
        for letter in word:
            state = state[letter]
            stem = state.stem or stem
            if not state.places:
                break
        found = state.found
        if found and found[1] and (stem or word in self.spelled_right):
            found = None
        return found or (stem and (stem, 0))


class State(dict):
    """A state of the joint automaton: letters to states, filled when a letter is first met."""

    def __init__(self, matcher: Matcher, places: dict[tuple[int, str], int]):
        super().__init__()
        self.matcher, self.places = matcher, places
        ends = [(edits, matcher.term[n]) for (n, awaited), edits in places.items()
                if not awaited and matcher.term[n] and edits <= edits_allowed(matcher.term[n])]
        self.found = min(ends)[::-1] if ends else None
        self.stem = next((matcher.stem[n] for (n, _), edits in places.items() if matcher.stem[n] and not edits), None)

    def __missing__(self, letter: str) -> State:
        trie, following = self.matcher.trie, set()
        for (node, awaited), edits in self.places.items():
            if awaited:
                if awaited == letter:
                    following.add((node, "", edits))
                continue
            following.add((node, "", edits + 1))  # an extra letter
            following |= {(n, "", edits + (x != letter)) for x, n in trie[node].items()}
            following |= {(trie[n][letter], x, edits + 1) for x, n in trie[node].items() if x != letter and letter in trie[n]}
        self[letter] = self.matcher.state(following)
        return self[letter]


@dataclass
class ToxicityModel:
    """weights: by term; spelled_right: words near a term that ordinary documents use; slope and bias: of the logistic curve."""

    weights: dict[str, float]
    spelled_right: frozenset[str] = frozenset()
    slope: float = 1.0
    bias: float = -3.0
    cached: Matcher | None = field(default=None, repr=False, compare=False)

    def evidence(self, text: str) -> float:
        """The weights of the text's matches, each by its context.

        A repeated term counts less each time, and half of the strongest match
        is taken off: a single mention is weak evidence.
        """
        if self.cached is None:
            self.cached = Matcher(self.weights, self.spelled_right)
        lower = text.lower()
        found = {w: hit for w in set(WORD.findall(lower)) if (hit := self.cached.find(w))}
        if not found:
            return 0.0
        terms: dict[str, float] = {}
        for m in re.finditer(r"\b(?:" + "|".join(map(re.escape, found)) + r")\b", lower):
            term, edits = found[m.group()]
            before, after = lower[max(0, m.start() - WINDOW):m.start()], lower[m.end():m.end() + WINDOW]
            quoted = REPORTING.search(before) or OPENING.search(before) and CLOSING.search(after)
            use = QUOTED if quoted else DIRECT if ADDRESS.search(before) or ADDRESS.search(after) else 1.0
            terms[term] = terms.get(term, 0.0) + use * MISSPELLED**edits
        each = [self.weights[t] * (x if x <= 1 else 1 + math.log(x)) for t, x in terms.items()]
        return sum(each) - max(self.weights[t] * min(x, 1) for t, x in terms.items()) / 2

    def evidence_of(self, text: Column) -> Column:
        """`evidence` of a text column, with NULL as an empty text."""
        model = ToxicityModel(self.weights, self.spelled_right)

        @F.pandas_udf("double")
        def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series([model.evidence(t or "") for t in texts], dtype=float)

        return evidence(text)

    def score(self, text: Column) -> Column:
        """0 to 1 for each text, higher where abuse is likelier."""
        return 1 / (1 + F.exp(-(F.lit(self.slope) * self.evidence_of(text) + F.lit(self.bias))))


def fit(labelled: DataFrame, most_rows: int = 10_000, least_weight: float = 2.5,
        documents: DataFrame | None = None, labels: DataFrame | None = None) -> ToxicityModel:
    """A model of labelled documents (text, toxic).

    It learns from most_rows of them at most, chosen by a hash of the text; a
    bound on what fitting costs, not on what is scored. A term is counted once
    for each different word before it, so that copies of a text count once. It
    needs a log-odds weight of least_weight and more toxic uses than chance
    gives to any word. Rows without a label only help to tell ordinary words
    from misspelled terms. So do all documents (doc_id, text) with their labels
    (doc_id, toxic), where they are given. Without toxic rows the lexicon is
    empty and all scores are low.
    """
    rows = labelled.where("toxic IS NOT NULL").select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    n = rows.count()
    if n > most_rows:
        rows = rows.where(F.shiftrightunsigned(F.xxhash64("text"), 1) < (most_rows << 63) // n)
    totals = rows.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    toxic, clean = totals.toxic, totals.n - totals.toxic
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)\w+"), F.lit(0))
    uses = rows.select("toxic", words.alias("words")).select("toxic", F.explode(F.arrays_zip(
        F.concat(F.array(F.lit("")), "words").alias("before"), F.col("words").alias("word"))).alias("use")).select("toxic", "use.*")
    counts = stored(
        uses.where(F.length("word") > 2).groupBy("word", "before").agg(F.max("toxic").alias("t"), F.max(1 - F.col("toxic")).alias("c"))
        .groupBy("word").agg(F.sum("t").alias("t"), F.sum("c").alias("c")), "word-uses")
    weight = F.log((F.col("t") + 0.5) / (toxic + 1) * (clean + 1) / (F.col("c") + 0.5))
    surprise = math.log(max(counts.count(), 1)) + 1
    strong = (weight >= least_weight) & (F.col("c") <= F.col("t") * 0.05) & (F.col("t") * math.log((totals.n + 1) / (toxic + 0.5)) >= surprise)
    terms = counts.where(strong).select("word", weight.alias("weight"))
    # Beginnings of words find inflected forms that are rare one by one.
    lengths = F.sequence(F.lit(4), F.least(F.length("word") - 1, F.lit(8)))
    stems = (counts.where(F.length("word") > 4).select("t", "c", F.explode(F.transform(lengths, lambda n: F.substring("word", F.lit(1), n))).alias("stem"))
             .groupBy(F.concat("stem", F.lit("*")).alias("word")).agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
             .where(strong & (F.col("c") == 0)).select("word", weight.alias("weight")))
    # The lexicon is small by nature: its words lie in one toxic row in hundreds at least.
    found = {r.word: r.weight for r in terms.union(stems).collect()}
    begun = lambda term: any(term[:n] + "*" in found for n in range(4, len(term.removesuffix("*"))))
    weights = {term: w for term, w in found.items() if not begun(term) or term[-1] != "*"}
    model = ToxicityModel(weights, frozenset())
    if weights:
        if documents is None:
            near = near_words(labelled, "toxic", weights).withColumn("toxic", F.col("key").cast("int"))
        else:
            near = near_words(documents, "doc_id", weights).join(known_labels(labels).select(F.col("doc_id").cast("string").alias("key"), "toxic"), "key", "left")
        model.spelled_right = ordinary_words(near)

    points = rows.select("toxic", model.evidence_of(F.col("text")).alias("x")).toPandas()
    model.slope, model.bias = logistic(points["x"].to_numpy(float), points["toxic"].to_numpy(float))
    return model


def near_words(documents: DataFrame, key: str, weights: dict[str, float]) -> DataFrame:
    """(key, word, term, edits): each document's words that stand for a term, with one of its columns as a string."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(weights)
        for batch in batches:
            rows = [(k, word, *hit) for k, text in zip(batch["key"], batch["text"], strict=True)
                    for word in set(WORD.findall((text or "").lower())) if (hit := matcher.find(word))]
            yield pd.DataFrame(rows, columns=["key", "word", "term", "edits"])

    return documents.select(F.col(key).cast("string").alias("key"), "text").mapInPandas(find, "key string, word string, term string, edits int")


def ordinary_words(near: DataFrame) -> frozenset[str]:
    """The misspelled terms among these uses (word, term, edits, toxic) that are words of their own.

    Clean documents use such a word, and more than a twentieth as often as toxic
    ones. Where no label tells, it is one that three documents or more use, and
    a tenth as many as use the term: each way to misspell a term is much rarer
    than the term. With digits in it, it is misspelled then.
    """
    uses = stored(near.groupBy("word", "term", "edits").agg(
        F.count("*").alias("n"), F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") == 0).alias("c")), "near-words")
    known = uses.where("edits = 0").groupBy("term").agg(F.sum("n").alias("uses"))
    frequent = (F.col("t") + F.col("c") == 0) & (F.col("n") >= 3) & (F.col("n") * 10 >= F.coalesce("uses", F.lit(0))) & ~F.col("word").rlike("[0-9]")
    common = F.col("c") > F.col("t") * 0.05
    return frozenset(r.word for r in uses.where("edits > 0").join(known, "term", "left").where(common | frequent).select("word").collect())


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and bias of a logistic curve through the points, by Newton's method with a weak pull towards (0.5, -3)."""
    prior, w = np.array([0.5, -3.0]), np.array([0.5, -3.0])
    design = np.column_stack([np.minimum(x, 30), np.ones_like(x)])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        gradient = design.T @ (p - y) + (w - prior)
        w = w - np.linalg.solve((design.T * (p * (1 - p))) @ design + np.eye(2), gradient)
    return max(float(w[0]), 0.01), float(w[1])


def known_labels(labels: DataFrame) -> DataFrame:
    """(doc_id, toxic), once for each labelled document."""
    return labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def labelled_documents(documents: DataFrame, labels: DataFrame, folds: Column | None = None) -> DataFrame:
    """(text, toxic) of the documents that have a label, of those folds only for which the condition on doc_id holds."""
    known = known_labels(labels)
    return documents.select("doc_id", "text").join(known if folds is None else known.where(folds), "doc_id").select("text", "toxic")
