"""Personal data in texts: fixed rules, and a classifier taught by weak labelers.

Emails, IP addresses, card numbers and phone numbers have rules of their own.
Passwords and access keys have none: anything long with letters and digits may
be one, and so may whatever follows a name like "password:". Labelers that know shapes, names of secrets and surroundings each vote
for or against such a candidate, or abstain. Expectation-maximisation finds
from their agreement how reliable each is; the probabilities that it gives to
the candidates then train a naive Bayes classifier over features of the spans,
which decides. All work on texts is done by Spark's own expressions; only
counts by votes and features, of which there is a fixed number of combinations,
reach the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans that begin together are listed.
KINDS = ("email", "ip", "card", "phone", "secret")

#: Names that stand before a secret.
SECRET_NAMES = ("password", "passwd", "pwd", "passphrase", "secret", "token", "api_key", "apikey", "access_key", "credential")

# What follows such a name and "=" or ":", up to its closing quote or white
# space; marks that end a sentence or a list item are not part of it. A plain
# word is no candidate, since ordinary sentences go on that way.
NAMED_VALUE = (
    r"""(?<=[=:][ \t]{0,3}["']?)(?<=(?i:"""
    + "|".join(SECRET_NAMES)
    + r""")["']?[ \t]{0,3}[=:][ \t]{0,3}["']?)(?!["'])(?!\p{Lu}?\p{Ll}*+(?:[\s.,;:!?"')\]}]|$))"""
    r"""(?:(?<=")[^\s"]++(?=")|(?<=')[^\s']++(?=')|\S*[^\s.,;"')\]}])"""
)

# Possessive repeats and the checks of the character before a match change no
# match; they keep long runs of one kind of character from being tried again
# from each of their characters, and from exhausting the stack.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": NAMED_VALUE + r"|(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{12,}+",
}

#: Openings of keys that services issue.
KEY_OPENINGS = ("AKIA", "ASIA", "ghp_", "gho_", "glpat-", "sk_live_", "sk-", "xoxb-", "xoxp-", "AIza")
CONTEXT_CHARS = 16
SPAN = "array<struct<start:int,kind:int,end:int,match:string,before:string>>"  # in the order in which spans are listed


def matches(text: Column, kind: str) -> Column:
    """The valid matches of a kind's pattern with their place: leftmost first, without overlap.

    Start and end count characters; ``before`` is what stands right before.
    """
    pattern = F.lit(PATTERNS[kind])
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.slice(F.split(text, PATTERNS[kind], -1), F.lit(1), F.size(found))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def place(done: Column, item: Column) -> Column:
        begin = done["at"] + F.char_length(item["gap"])
        end = begin + F.char_length(item["match"])
        span = F.struct(
            begin.alias("start"),
            F.lit(KINDS.index(kind)).alias("kind"),
            end.alias("end"),
            item["match"].alias("match"),
            F.right(item["gap"], F.lit(CONTEXT_CHARS)).alias("before"),
        )
        # Only what is kept costs a copy of the list.
        kept = F.when(is_valid(kind, span), F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    items = F.zip_with(gaps, found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    placed = F.aggregate(items, start, place, lambda done: done["spans"])
    return F.when(F.regexp_like(text, pattern), placed).otherwise(F.array().cast(SPAN))


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The card checksum: from the right, every second digit counts double, less 9 if over 9."""
    places = F.sequence(F.lit(0), F.char_length(number) - 1)

    def value(place: Column) -> Column:
        digit = F.substring(F.reverse(number), place + 1, F.lit(1)).cast("int")
        doubled = digit * (1 + place % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    return F.aggregate(places, F.lit(0), lambda total, place: total + value(place).cast("int")) % 10 == 0


def is_valid(kind: str, span: Column) -> Column:
    match kind:
        case "ip":
            parts = F.transform(F.split(span["match"], r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", ""))
            return F.forall(parts, lambda part: (F.char_length(part) <= 3) & (F.left(part, F.lit(3)).cast("int") <= 255))
        case "card":
            number = digits(span["match"])
            return F.when(F.char_length(number).between(14, 19), passes_luhn(number)).otherwise(False)
        case "phone":
            return F.char_length(digits(span["match"])).between(10, 15)
    return F.lit(True)


def rule_spans(text: Column) -> Column:
    """The spans of the kinds with fixed rules; matches that fail a rule are dropped."""
    return F.concat(*(matches(text, kind) for kind in KINDS[:4]))


def vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, 0).otherwise(-1)


def starts_with_any(text: Column, openings: tuple[str, ...]) -> Column:
    return reduce(Column.__or__, [F.startswith(text, F.lit(opening)) for opening in openings])


def labeler_votes(span: Column) -> list[Column]:
    """1 for a secret, 0 against, -1 for an abstention."""
    text, before = span["match"], F.lower(span["before"])
    letters = F.char_length(F.regexp_replace(text, "[^A-Za-z]", ""))
    n_digits = F.char_length(digits(text))
    named = F.regexp_like(before, F.lit(f"(?:{'|'.join(SECRET_NAMES)})[\\s\"':=]*$"))
    return [
        vote((letters >= 4) & (n_digits >= 2) & ~F.regexp_like(text, F.lit("[/+-]")), letters == 0),
        vote(starts_with_any(text, KEY_OPENINGS), F.lit(False)),
        vote(named, F.regexp_like(before, F.lit(r"\p{L}{2},?\s$")) & (letters < 4)),
        vote(F.regexp_like(before, F.lit("[=:]\\s*[\"']?$")), F.regexp_like(text, F.lit("^[0-9]+(?:[/+-][0-9]+)*$"))),
    ]


def span_features(span: Column) -> list[Column]:
    """Small numbers that describe a candidate."""
    text, length = span["match"], F.char_length(span["match"])
    return [
        F.least(F.floor(length / 8), F.lit(6)).cast("int"),
        F.floor(4 * F.char_length(digits(text)) / length).cast("int"),
        F.when(F.regexp_like(text, F.lit("[a-z]")), 1).otherwise(0) + F.when(F.regexp_like(text, F.lit("[A-Z]")), 2).otherwise(0),
        F.when(F.regexp_like(text, F.lit("[/+-]")), 1).otherwise(0),
        F.when(F.regexp_like(span["before"], F.lit("[=:\"']\\s*$")), 1).otherwise(0),
    ]


@dataclass
class SecretModel:
    """Log odds for "secret": a constant, and one for each feature's values."""

    constant: float
    values: list[dict[int, float]]

    def accepts(self, span: Column) -> Column:
        """Whether the classifier takes a candidate for a secret."""
        parts = [F.lit(self.constant)]
        for feature, odds in zip(span_features(span), self.values):
            chosen = reduce(lambda case, item: case.when(feature == item[0], item[1]), sorted(odds.items()), F)
            parts.append(chosen.otherwise(0.0) if odds else F.lit(0.0))
        return reduce(add, parts) > 0


def estimate_secrets(counts: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[dict, list]:
    """Probability of "secret" for each combination of votes, and the labelers' reliabilities.

    A reliability is the chance of each vote given the truth. The search starts
    from the share of votes in favour.
    """
    total = defaultdict(int)
    for votes, count in counts:
        total[votes] += count
    chance = {}
    for votes in total:
        cast = [v for v in votes if v >= 0]
        chance[votes] = (sum(cast) + 0.5) / (len(cast) + 1)
    reliability: list = []
    for _ in range(rounds):
        weight = {truth: 1.0 for truth in (0, 1)}
        seen: dict = defaultdict(lambda: 0.5)
        for votes, count in total.items():
            for truth, share in ((1, chance[votes]), (0, 1 - chance[votes])):
                weight[truth] += count * share
                for labeler, cast_vote in enumerate(votes):
                    seen[labeler, truth, cast_vote] += count * share
        labelers = range(len(next(iter(total), ())))
        reliability = [
            {(truth, v): seen[k, truth, v] / sum(seen[k, truth, u] for u in (-1, 0, 1)) for truth in (0, 1) for v in (-1, 0, 1)}
            for k in labelers
        ]
        for votes in total:
            odds = math.log(weight[1] / weight[0]) + sum(
                math.log(reliability[k][1, v] / reliability[k][0, v]) for k, v in enumerate(votes)
            )
            chance[votes] = 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))
    return chance, reliability


def candidates(text: Column) -> Column:
    return matches(text, "secret")


def train_secrets(documents: DataFrame) -> SecretModel:
    """Teach the classifier from all candidates in ``documents``; without any it accepts none."""
    spans = documents.select(F.explode(candidates(F.col("text"))).alias("span"))
    votes, features = labeler_votes(F.col("span")), span_features(F.col("span"))
    names = [f"c{at}" for at in range(len(votes) + len(features))]
    rows = (
        spans.select(*(column.alias(name) for column, name in zip([*votes, *features], names)))
        .groupBy(*names)
        .count()
        .collect()
    )
    counts = [(tuple(row[: len(votes)]), tuple(row[len(votes) : -1]), row[-1]) for row in rows]
    chance, _ = estimate_secrets([(cast, count) for cast, _, count in counts])
    weight = [1.0, 1.0]
    seen: list = [defaultdict(lambda: [0.5, 0.5]) for _ in features]
    for cast, values, count in counts:
        for truth, share in ((1, chance[cast]), (0, 1 - chance[cast])):
            weight[truth] += count * share
            for feature, value in enumerate(values):
                seen[feature][value][truth] += count * share
    if not counts:
        return SecretModel(-1.0, [{} for _ in features])
    return SecretModel(
        math.log(weight[1] / weight[0]),
        [
            {value: math.log(pair[1] / weight[1]) - math.log(pair[0] / weight[0]) for value, pair in known.items()}
            for known in seen
        ],
    )


def find_personal_data(documents: DataFrame, model: SecretModel) -> DataFrame:
    """``doc_id``, ``text`` and ``found``: the spans of personal data in every whole text.

    ``found`` is sorted by start, then by kind in the order of ``KINDS``. A
    secret that overlaps another span is left out. Null texts count as empty;
    repeated rows are searched each.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", text.alias("text")).withColumn("ruled", rule_spans(F.col("text")))
    secrets = F.filter(
        candidates(F.col("text")),
        lambda s: model.accepts(s) & ~F.exists("ruled", lambda r: (r["start"] < s["end"]) & (s["start"] < r["end"])),
    )
    return rows.select("doc_id", "text", F.array_sort(F.concat("ruled", secrets)).alias("found"))


def number_of(spans: Column, kind: str) -> Column:
    """How many of the spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def listing(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with ``[kind]`` in the place of each span; of overlapping spans the first names the kind."""
    kinds = F.array(*map(F.lit, KINDS))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def replace(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        new = F.concat(done["parts"], F.array(gap, F.concat(F.lit("["), kinds[span["kind"]], F.lit("]"))))
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] >= done["at"], new).otherwise(done["parts"]).alias("parts"),
        )

    def finish(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.char_length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, replace, finish)).otherwise(text)


def redact(documents: DataFrame, model: SecretModel) -> DataFrame:
    """The documents with personal data replaced in ``text``; null texts stay null.

    Where there is a column ``n_chars``, it gets the new length.
    """
    text = F.col("text")
    ruled = rule_spans(text)
    secrets = F.filter(candidates(text), model.accepts)
    clean = documents.withColumn("text", redacted(text, F.array_sort(F.concat(ruled, secrets))))
    if "n_chars" not in documents.columns:
        return clean
    return clean.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))
