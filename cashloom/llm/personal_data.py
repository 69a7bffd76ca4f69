"""Finds personal data in texts with column expressions alone.

Strict patterns give the base spans: e-mail and IP addresses, payment cards and phone
numbers.  Beyond them, long numbers and secret-like strings are candidates on which three
weak labelers vote: the shape of the text, a list of cue words before it, and the characters
around it.  Expectation-maximisation over the counts of vote patterns estimates how reliable
each labeler is; a naive Bayes classifier learned from the resulting probabilities decides
which candidates are spans.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone", "number", "secret"]
SPANS = "array<struct<start:int,kind:int,end:int>>"

# A run of name characters is tried from its start only, or from where the last match ended,
# which keeps long runs without an @ linear and finds the same matches; so does a run of digits for
# IP addresses.  Nothing follows the repeated groups, so they need not give characters back; without
# that, Java's matcher would go one call deeper for each repeat.
NAME = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:(?<!{NAME})|\G){NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
CANDIDATE = r"(?<![A-Za-z0-9_+/-])(?:[A-Za-z0-9_+/-]{24,}+|[0-9](?:[\x20./-]?[0-9]){8,}+)"

CUES = r"(?i)\b(token|key|secret|password|passwd|card|account|acct|iban|ssn|tel|phone|id|konto|cuenta|compte)\b"
OTHER_CUES = r"(?i)\b(isbn|issn|doi|version|page|order|invoice|article|section)\b"
VOTES = ["shape", "cue", "around"]
FEATURES = [*VOTES, "letters", "size"]
CONTEXT = 24
SLICE = 200
ROUNDS = 50


def matches(text: Column, pattern: str, worth: Column) -> Column:
    """Every match as (start, end, value, before), leftmost first, in code points.

    ``before`` is the text between the match and the one before it, cut to ``CONTEXT``.  Texts that
    fail the cheap test ``worth`` are not searched.
    """
    found = "array<struct<start:int,end:int,value:string,before:string>>"
    state = f"struct<at:int,out:{found}>"
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")
    )

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        match = F.struct(start, end, part["value"], F.right(part["gap"], F.lit(CONTEXT)))
        grown = F.concat(done["out"], F.array(match).cast(found))
        return F.struct(end, F.when(part["value"].isNull(), done["out"]).otherwise(grown)).cast(state)

    def located(some: Column, at: Column) -> Column:
        return F.aggregate(some, F.struct(at, none).cast(state), add, lambda done: done["out"])

    # Growing one long array copies it for each match, so matches are located a slice at a time.
    none = F.array().cast(found)

    def length(some: Column) -> Column:
        return F.aggregate(some, F.lit(0), lambda n, p: n + F.length(p["gap"]) + F.coalesce(F.length(p["value"]), F.lit(0)))

    def by_slice(parts: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(parts), F.lit(SLICE))
        slices = F.transform(firsts, lambda k: F.slice(parts, k, F.lit(SLICE)))
        ends = F.aggregate(slices, F.array(F.lit(0)), lambda ends, s: F.concat(ends, F.array(F.element_at(ends, -1) + length(s))))
        return F.flatten(F.zip_with(slices, F.slice(ends, F.lit(1), F.size(firsts)), located))

    def every(parts: Column) -> Column:
        return F.when(F.size(parts) <= SLICE, located(parts, F.lit(0))).otherwise(by_slice(parts))

    # The one-element array evaluates the parts once, however often they are used.
    return F.when(worth, F.transform(F.array(parts), every)[0]).otherwise(none)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def has_length(text: Column, low: int, high: int) -> Column:
    return (F.length(text) >= low) & (F.length(text) <= high)


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(number, -place, F.lit(1)).cast("int") * (F.lit(2) - place % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def small_part(part: Column) -> Column:
    """Whether a part of an IP address is at most 255, leading zeros allowed."""
    bare = F.regexp_replace(part, "^0+(?=[0-9])", "")
    return F.when(F.length(bare) > 3, False).otherwise(F.substring(bare, 1, 3).cast("int") <= 255)


def spans_of(found: Column, kind: str) -> Column:
    return F.transform(found, lambda m: F.struct(m["start"], F.lit(KINDS.index(kind)), m["end"])).cast(SPANS)


def with_base_spans(docs: DataFrame) -> DataFrame:
    """Adds ``base``: the spans of the strict patterns, and ``candidates`` that touch none of them."""
    text = F.coalesce(F.col("text"), F.lit(""))
    emails = matches(text, EMAIL, F.contains(text, F.lit("@")))
    ips = F.filter(
        matches(text, IP, text.rlike(r"[0-9]\.[0-9]+\.[0-9]")),
        lambda m: F.forall(F.split(m["value"], r"\."), small_part),
    )
    cards = F.filter(
        matches(text, CARD, text.rlike(r"[0-9](?:[\x20-]?[0-9]){11}")),
        lambda m: has_length(digits(m["value"]), 12, 19) & luhn(digits(m["value"])),
    )
    phones = F.filter(matches(text, PHONE, F.contains(text, F.lit("+"))), lambda m: has_length(digits(m["value"]), 9, 15))
    found = {"email": emails, "ip": ips, "card": cards, "phone": phones}
    base = F.array_sort(F.concat(*(spans_of(m, kind) for kind, m in found.items())))
    docs = docs.withColumn("base", base)

    def apart(m: Column) -> Column:
        return ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))

    candidates = F.filter(matches(text, CANDIDATE, text.rlike(CANDIDATE)), apart)
    return docs.withColumn("candidates", F.transform(candidates, _votes))


def _votes(m: Column) -> Column:
    """A candidate with its votes (1 for, -1 against, 0 none) and features."""
    value, before = m["value"], m["before"]
    number = digits(value)
    letters = value.rlike("[A-Za-z]").cast("int")
    shape = F.when(value.rlike("^([0-9a-f]{32,}|[0-9A-F]{32,}|[0-9]{13,19})$"), 1).when(~value.rlike("[0-9]"), -1).otherwise(0)
    cue = F.when(before.rlike(CUES), 1).when(before.rlike(OTHER_CUES), -1).otherwise(0)
    around = F.when(before.rlike("[=:#\"']\\s?$"), 1).when(before.rlike("[A-Za-z0-9/.]$"), -1).otherwise(0)
    size = F.least(F.lit(9), F.length(F.when(letters == 1, value).otherwise(number)) / 8).cast("int")
    names = [("start", m["start"]), ("end", m["end"]), ("shape", shape), ("cue", cue), ("around", around)]
    return F.struct(*(c.alias(n) for n, c in [*names, ("letters", letters), ("size", size)]))


@dataclass
class SpanClassifier:
    """Log-odds of a candidate: a start value plus one weight for each feature's value."""

    start: float
    weights: dict[str, dict[int, float]]

    def accepts(self, m: Column) -> Column:
        total = F.lit(self.start)
        for name, by_value in self.weights.items():
            if by_value:
                pairs = [F.lit(x) for pair in by_value.items() for x in pair]
                total = total + F.coalesce(F.element_at(F.create_map(*pairs), m[name]), F.lit(0.0))
        return total > 0


def fit_classifier(found: DataFrame) -> SpanClassifier:
    """Learns from the candidates of all texts; only counts of feature patterns reach the driver."""
    each = found.select(F.explode("candidates").alias("c")).select("c.*")
    rows = each.groupBy(*FEATURES).agg(F.count("*").alias("n")).collect()
    if not rows:
        return SpanClassifier(-1.0, {})
    chances = vote_probabilities([([r[v] for v in VOTES], r["n"]) for r in rows])
    yes = sum(p * r["n"] for p, r in zip(chances, rows))
    no = sum(r["n"] for r in rows) - yes
    weights: dict[str, dict[int, float]] = {}
    for name in FEATURES:
        values = sorted({r[name] for r in rows})
        for value in values:
            share = [(p * r["n"], (1 - p) * r["n"]) for p, r in zip(chances, rows) if r[name] == value]
            top = (sum(s[0] for s in share) + 1) / (yes + len(values))
            weights.setdefault(name, {})[value] = log(top * (no + len(values)) / (sum(s[1] for s in share) + 1))
    return SpanClassifier(log((yes + 1) / (no + 1)), weights)


def vote_probabilities(patterns: list[tuple[list[int], int]]) -> list[float]:
    """For each pattern of votes and its count, the probability that such a candidate is personal data.

    Votes are taken as independent given the truth.  The start assumes that each labeler is right
    more often than not, which tells the two classes apart.
    """
    chances = [1 / (1 + exp(-2 * sum(votes) - 0.5)) for votes, _ in patterns]
    total = sum(n for _, n in patterns)
    for _ in range(ROUNDS):
        tables = []
        for truth in (1, 0):
            own = [(p if truth else 1 - p) * n for p, (_, n) in zip(chances, patterns)]
            shares = {
                (k, vote): (sum(w for w, (votes, _) in zip(own, patterns) if votes[k] == vote) + 1) / (sum(own) + 3)
                for k in range(len(VOTES))
                for vote in (-1, 0, 1)
            }
            tables.append(((sum(own) + 1) / (total + 2), shares))
        odds = [
            log(tables[0][0] / tables[1][0])
            + sum(log(tables[0][1][k, vote] / tables[1][1][k, vote]) for k, vote in enumerate(votes))
            for votes, _ in patterns
        ]
        chances = [1 / (1 + exp(-max(-30, min(30, x)))) for x in odds]
    return chances


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base`` and ``spans``, arrays of (start, kind, end) in code points, end exclusive.

    ``kind`` is an index into ``KINDS``; ``spans`` holds the base spans and the accepted candidates,
    by start and kind.  A null or empty text has none.  All rows and other columns stay; columns that
    are named ``base`` or ``spans`` already are replaced.
    """
    kept = [c for c in docs.columns if c not in ("base", "spans")]
    return _spans(docs).select(*(F.col("row")[c].alias(c) for c in kept), "base", "spans")


def _spans(docs: DataFrame) -> DataFrame:
    """(row, text, base, spans), where ``row`` holds the columns of ``docs``, whatever their names."""
    found = with_base_spans(docs.select(F.struct("*").alias("row"), "text"))
    accepted = fit_classifier(found).accepts
    more = F.transform(
        F.filter("candidates", accepted),
        lambda m: F.struct(m["start"], F.lit(KINDS.index("number")) + m["letters"], m["end"]),
    ).cast(SPANS)
    return found.withColumn("spans", F.array_sort(F.concat("base", more))).drop("candidates")


def described(spans: str | Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    text = F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"]))
    return F.array_join(text, ",")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span in ``text`` replaced by its kind in angle brackets; null texts stay null.

    Of overlapping spans the first is named and the rest of the others is removed with it.
    """
    names = F.array(*map(F.lit, KINDS))
    text = F.col("text")

    def replace(done: Column, span: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, F.greatest(F.lit(0), span["start"] - done["at"]))
        mark = F.when(span["start"] >= done["at"], F.concat(F.lit("<"), names[span["kind"]], F.lit(">"))).otherwise("")
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["out"], kept, mark).alias("out")
        ).cast("struct<at:int,out:string>")

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out")).cast("struct<at:int,out:string>")

    def rest(done: Column) -> Column:
        return F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))

    masked = F.when(F.size("spans") > 0, F.aggregate("spans", start, replace, rest)).otherwise(text)
    return _spans(docs).select(*((masked if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns))
