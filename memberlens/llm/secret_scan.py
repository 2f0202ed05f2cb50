"""Secrets in texts: passwords and keys by their form, and random strings by character statistics.

Three patterns find secrets that something announces. For the rest, two Markov
models of character pairs compare each long string: one learned from random
strings, one from ordinary words and identifiers. Where the random model is far
likelier, the string is reported too. What is compared is the string's longest stretch of letters
and digits: paths, dates, UUIDs and names joined by _ or - have only short ones and are never secrets.

Everything runs as Spark SQL functions. A span is (start, end, kind), counted
in characters, with the end left out.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: kind: (pattern, the group whose length counts, its least length)
KINDS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"(AKIA[A-Z0-9]+)", 1, 16),
    "hex": (r"([0-9a-f]{32,})", 1, 32),
}
#: What can follow one another in a secret; any other character ends it.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-="
#: Shorter strings are too few pairs to tell random ones by.
LEAST_RANDOM = 16
#: Numbers of up to 19 digits are those of cards, accounts and orders; a random key of letters and digits is never all digits.
CANDIDATE = rf"((?![0-9]{{{LEAST_RANDOM},19}}(?![A-Za-z0-9+/_=-]))[A-Za-z0-9+/_=-]{{{LEAST_RANDOM},}})"
#: So many pairs are added to those seen after each character, spread by the frequencies of all characters.
WEIGHT = 10
SPANS = "array<struct<start:int,end:int,kind:string>>"


def spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """The pattern's matches in the text, leftmost first and without overlap, less those whose group is too short.

    The pieces between matches and the matches' lengths give the places.
    """
    between, whole, part = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    lengths = F.zip_with(F.transform(between, F.length), F.zip_with(whole, part, lambda w, p: F.struct(F.length(w).alias("whole"), F.length(p).alias("part"))),
                         lambda gap, m: F.struct(gap.alias("gap"), m.alias("m")))
    start = F.struct(F.lit(0).alias("at"), F.lit(None).cast(SPANS).alias("found"))

    def step(seen: Column, x: Column) -> Column:
        begin = seen["at"] + x["gap"]
        span = F.array(F.struct(begin.alias("start"), (begin + x["m"]["whole"]).alias("end"), F.lit(kind).alias("kind")))
        return F.struct(
            (begin + F.coalesce(x["m"]["whole"], F.lit(0))).alias("at"),
            F.when(x["m"]["part"] >= least, F.concat(F.coalesce(seen["found"], F.array().cast(SPANS)), span)).otherwise(seen["found"]).alias("found"))

    # Most texts have no match, and a plain search tells so at little cost.
    return F.when(text.rlike(pattern), F.coalesce(F.aggregate(lengths, start, step)["found"], F.array().cast(SPANS))).otherwise(F.array().cast(SPANS))


@dataclass(frozen=True)
class PairModel:
    """For each pair of characters of ALPHABET, the log-likelihood of a random string less that of an ordinary word."""

    ratios: tuple[float, ...]
    least_total: float = 12.0
    least_mean: float = 0.6

    def is_random(self, string: Column) -> Column:
        codes = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
        table = F.lit(list(self.ratios))
        pairs = F.sequence(F.lit(1), F.greatest(F.size(codes) - 1, F.lit(1)))
        total = F.aggregate(pairs, F.lit(0.0), lambda sum_, i: sum_ + F.coalesce(
            F.get(table, F.get(codes, i - 1) * len(ALPHABET) + F.get(codes, i)), F.lit(0.0)))
        return (F.length(string) >= LEAST_RANDOM) & (total >= self.least_total) & (total >= self.least_mean * (F.length(string) - 1))


def fit(samples: DataFrame) -> PairModel:
    """A model of labelled samples (string, is_random).

    Where a character was seldom seen, the frequencies of all characters stand in
    for what follows it. A class without samples takes all for equally likely.
    NULLs are left out.
    """
    codes = F.transform(F.split("string", ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    pairs = samples.where("string <> '' AND is_random IS NOT NULL").select("is_random", codes.alias("codes")).select("is_random", F.explode(
        F.zip_with(F.expr("slice(codes, 1, size(codes) - 1)"), F.expr("slice(codes, 2, size(codes))"), lambda a, b: F.when(
            (a >= 0) & (b >= 0), F.struct(a.alias("a"), b.alias("b"))))).alias("pair"))
    # At most one row for each class and pair of characters.
    seen = {(r.is_random, r.a, r.b): r["count"] for r in pairs.where("pair IS NOT NULL").groupBy("is_random", "pair.a", "pair.b").count().collect()}
    size, ratios = range(len(ALPHABET)), []
    for kind, sign in ((True, 1), (False, -1)):
        ends = [sum(seen.get((kind, a, b), 0) for a in size) + 1 for b in size]
        for a in size:
            row = [seen.get((kind, a, b), 0) for b in size]
            ratios.append([sign * log((n + WEIGHT * end / sum(ends)) / (sum(row) + WEIGHT)) for n, end in zip(row, ends, strict=True)])
    return PairModel(tuple(x + y for random, ordinary in zip(ratios[:len(size)], ratios[len(size):], strict=True) for x, y in zip(random, ordinary, strict=True)))


def labelled_strings(documents: DataFrame, most_documents: int = 20_000) -> DataFrame:
    """(string, is_random) samples from texts: what announced secrets hold, and ordinary words of eight letters or more, with a number at their end too.

    They come from most_documents documents at most, chosen by a hash of the
    text; a bound on what fitting costs, not on what is scanned.
    """
    n = documents.count()
    rows = documents.select("text") if n <= most_documents else documents.select("text").where(
        F.shiftrightunsigned(F.xxhash64("text"), 1) < (most_documents << 63) // n)
    secret = F.concat(*[F.regexp_extract_all("text", F.lit(p), F.lit(group)) for p, group, _ in KINDS.values()])
    words = F.regexp_extract_all("text", F.lit(r"(?<![A-Za-z0-9])([A-Za-z_-]{8,}[0-9]{0,4})(?![A-Za-z0-9=])"), F.lit(1))
    labelled = lambda strings, is_random: F.transform(strings, lambda s: F.struct(s.alias("string"), F.lit(is_random).alias("is_random")))
    return rows.select(F.explode(F.concat(labelled(F.filter(secret, lambda s: F.length(s) >= LEAST_RANDOM), True), labelled(words, False))).alias("x")).select("x.*")


def find(text: Column, model: PairModel | None = None) -> dict[str, Column]:
    """The spans of each kind in a text column, and with a model those of kind `random`, which overlap no others. NULL has none."""
    text = F.coalesce(text, F.lit(""))
    found = {kind: spans(text, kind, *rule) for kind, rule in KINDS.items()}
    if model:
        found["random"] = spans(text, "random", CANDIDATE, 1, LEAST_RANDOM)
    return found


def longest_part(string: Column) -> Column:
    """The longest stretch of letters and digits."""
    return F.array_max(F.transform(F.split(string, "[^A-Za-z0-9]+"), lambda p: F.struct(F.length(p).alias("n"), p.alias("part"))))["part"]


def scan(documents: DataFrame, model: PairModel) -> DataFrame:
    """documents with the columns assign, access, hex and random: the spans of each kind.

    Columns of these names are replaced.
    """
    held = documents.withColumns(find(F.col("text"), model))
    known = F.concat("assign", "access", "hex")
    new = F.filter("random", lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])) & model.is_random(
        longest_part(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"]))))
    return held.withColumn("random", F.when(F.size("random") > 0, new).otherwise(F.col("random")))


def in_order(*columns: str) -> Column:
    """The spans of these columns by start, and at one start in the columns' order."""
    rank = F.array(*[F.lit(c) for c in columns])
    return F.transform(F.array_sort(F.transform(F.concat(*columns), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(rank, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))


def redacted(text: Column, found: Column, mark: str = "[secret]") -> Column:
    """The text with each stretch that spans cover replaced by a mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(seen: Column, s: Column) -> Column:
        kept = F.substring(text, seen["at"] + 1, s["start"] - seen["at"])
        return F.when(s["start"] < seen["at"], F.struct(F.greatest(seen["at"], s["end"]).alias("at"), seen["out"].alias("out"))).otherwise(
            F.struct(s["end"].alias("at"), F.concat(seen["out"], kept, F.lit(mark)).alias("out")))

    return F.when(F.size(found) > 0, F.aggregate(
        F.array_sort(found), start, step, lambda x: F.concat(x["out"], F.substring(text, x["at"] + 1, F.length(text))))).otherwise(text)
