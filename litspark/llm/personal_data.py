"""Personal data in whole texts: exact kinds by their form, others by weak supervision.

E-mail addresses, IP addresses, card and phone numbers are told by their form alone.
Secrets (with identity numbers), persons and postal addresses are found by weak supervision:
patterns propose spans, and three labelers vote on each, one by its form, one by a gazetteer
and one by its context.  Expectation-maximisation estimates how far each can be relied on,
without labelled examples.  A classifier that also sees other features of the span then
learns the estimated labels and decides.

Everything runs as Spark expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: In these patterns a run of characters is never entered in its middle, so that long runs take linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: At most 255, with any zeros before.
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

BASE_KINDS = ("email", "ip", "card", "phone")
LEARNED_KINDS = ("secret", "person", "address")

#: This much text before a match is its context.
CONTEXT = 80

#: Words that announce a secret or an identity number.
SECRET_WORDS = (
    "password", "passwd", "passphrase", "passcode", "passwort", "contraseña", "mot de passe", "pwd", "pin", "secret", "token", "bearer", "credential", "ssn",
    "social security number", "iban", "passport", "passport number", "account number", "licence number", "license number", "tax id",
    "api key", "api_key", "apikey", "access key", "access_key", "private key", "private_key", "secret key", "secret_key",
)

#: Common first names in the languages of the documents.
FIRST_NAMES = (
    "Alice", "Andrea", "Andrew", "Anna", "Anne", "Antonio", "Carlos", "Carmen", "Charles", "Charlotte", "Claire", "Daniel", "David", "Elena", "Elizabeth", "Emily",
    "Emma", "Felix", "Francisco", "François", "Hans", "Isabel", "James", "Jan", "Javier", "Jean", "Jennifer", "Johannes", "John", "José", "Juan", "Julia", "Karl",
    "Klaus", "Laura", "Linda", "Lisa", "Louis", "Lucas", "Luis", "Manuel", "Maria", "María", "Marie", "Mark", "Martin", "Mary", "Michael", "Miguel", "Nicolas",
    "Patricia", "Paul", "Peter", "Philippe", "Pierre", "Robert", "Sabine", "Sarah", "Sofia", "Sophie", "Stefan", "Susan", "Thomas", "William", "Wolfgang",
)

_NAME = r"\p{Lu}[\p{L}'-]++"
_NAMES = rf"{_NAME}(?:\x20(?:\p{{Lu}}\.\x20)?{_NAME}){{0,2}}+"
_TITLE = r"(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Madame|Monsieur|Mme|Señora?|Sra?)\b\.?"
_INTRODUCTION = r"(?:(?i:my name is|name|signed|sincerely|regards|patient|customer|ich heiße|je m'appelle|me llamo)\b[,:]?)"
_STREET = r"(?:Street|St|Road|Rd|Avenue|Ave|Lane|Ln|Drive|Boulevard|Blvd|Court|Square|Terrace)\b"
_TOWN = rf"(?:,?\s(?:[0-9]{{4,5}}\s{_NAME}|{_NAME},?\s(?:[A-Z]{{2}}\s)?[0-9]{{5}}|{_NAME},?\s[A-Z]{{1,2}}[0-9][0-9A-Z]?\s[0-9][A-Z]{{2}}))?+"

#: What announces a value directly, at the start of a match.
_ANNOUNCED = rf"(?i:\b(?=[{''.join(sorted({w[0] for w in SECRET_WORDS}))}])(?:{'|'.join(SECRET_WORDS)})\b[\"']?\s{{0,3}}(?:[:=]|is\b|ist\b|est\b|es\b)\s{{0,3}}[\"']?)"
_BEFORE_NAME = rf"(?:{_INTRODUCTION}\s{{1,3}})?(?:{_TITLE}\s{{1,3}})?"

#: The candidates of each kind.  An announced value has any length; without a digit or a sign it must end its clause, as "secret: it was him" tells none.
PROPOSED = {
    "secret": (
        rf"{_ANNOUNCED}(?:(?=[^\s\"',;]*[^\p{{L}}\s\"',;.!?)])[^\s\"',;]*[^\s\"',;.!?)]|\p{{L}}++(?=[.!?]?[\"']?(?:\s*$|\s*[\r\n]|[,;])))"
        r"|(?<![A-Za-z0-9_-])(?=[A-Za-z0-9_-]{9})[A-Za-z_-]*+[0-9][A-Za-z0-9_-]*+"
    ),
    "person": rf"\b(?=[\p{{Lu}}cijmnprs])(?:{_INTRODUCTION}\s{{1,3}}(?:{_TITLE}\s{{1,3}})?|{_TITLE}\s{{1,3}}){_NAMES}|\b(?=\p{{Lu}})(?:{'|'.join(FIRST_NAMES)})\x20(?:\p{{Lu}}\.\x20)?{_NAME}",
    "address": (
        rf"(?<![0-9A-Za-z])[0-9]{{1,5}}[A-Za-z]?\x20(?:{_NAME}\x20){{1,3}}?{_STREET}{_TOWN}"
        rf"|\b\p{{Lu}}[\p{{L}}-]*(?:straße|strasse|str\.|weg|platz|allee|gasse)\x20[0-9]{{1,4}}[a-z]?\b{_TOWN}"
        rf"|(?<![0-9A-Za-z])[0-9]{{1,4}},?\x20(?:rue|avenue|boulevard|place|chemin)\x20(?:(?:de|du|des|la|le|les)\x20|de\x20la\x20)?{_NAME}{_TOWN}"
        rf"|\b(?:Calle|Avenida|Plaza|Paseo)\x20(?:(?:de|del|la)\x20)*{_NAME}(?:\x20{_NAME})?,?\x20[0-9]{{1,4}}\b{_TOWN}"
    ),
}
#: The part of a match that announces the value and does not belong to it.
_LEADS = {"secret": _ANNOUNCED, "person": _BEFORE_NAME, "address": ""}

_SPANS = "array<struct<start: bigint, end: bigint, value: string, before: string>>"


def _matches(text: Column, pattern: str, present: str) -> Column:
    """All matches with their code point offsets and the text before; ``present`` tells quickly if there are any."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values)), lambda x: F.struct(F.char_length(x).alias("n"), F.right(x, F.lit(CONTEXT)).alias("before")))
    none = F.array().cast(_SPANS)

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]["n"]
        end = start + F.char_length(x["value"])
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"), x["gap"]["before"].alias("before"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    found = F.aggregate(
        F.arrays_zip(values.alias("value"), between.alias("gap")), F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")), add, lambda s: s["spans"]
    )
    return F.when(F.rlike(text, F.lit(present)), found).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Whether a number's check digit is right: from the end, every second digit counts double."""
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(digits, F.lit(0), lambda n, d: n + F.when(d > 9, d - 9).otherwise(F.coalesce(d, F.lit(0)))) % 10 == 0


def base_spans(text: Column) -> Column:
    """A struct with the spans of each base kind, leftmost and not overlapping within a kind."""
    text = F.coalesce(text, F.lit(""))
    count = lambda s: F.char_length(_digits(s["value"]))
    return F.struct(
        _matches(text, EMAIL, EMAIL).alias("email"),
        F.filter(_matches(text, IP, IP), lambda s: F.rlike(s["value"], F.lit(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))).alias("ip"),
        F.filter(_matches(text, CARD, r"[0-9](?:[\x20-]?[0-9]){15}"), lambda s: count(s).between(16, 19) & _passes_luhn(s["value"])).alias("card"),
        F.filter(_matches(text, PHONE, PHONE), lambda s: count(s).between(8, 15)).alias("phone"),
    )


def _signals(kind: str, value: Column, before: Column) -> tuple[list[Column], list[Column]]:
    """The votes by form, gazetteer and context on a candidate, and further features of it."""
    like = lambda text, pattern: F.rlike(text, F.lit(pattern))
    length, digits = F.char_length(value), F.char_length(_digits(value))
    if kind == "secret":
        known = r"^(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?:sk|pk|ghp|gho|xox[a-z]|AKIA)[_-]?[A-Za-z0-9_-]{16,}|[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30})$"
        mixed = (length >= 20) & (digits >= 4) & like(value, "[A-Za-z]")
        votes = [like(value, known) | mixed, like(before, rf"(?i)\b(?:{'|'.join(SECRET_WORDS)})\b"), like(before, r"(?i)(?:[=:]|\b(?:is|ist|est|es))\s*[\"']?$")]
        return votes, [length >= 20, digits * 4 >= length, like(value, "[^A-Za-z0-9]"), like(value, "^[A-Za-z]*(?:[-_][A-Za-z]+)*[-_]?[0-9]{1,4}$")]
    if kind == "person":
        votes = [like(value, r"\x20"), like(value, rf"^(?:{'|'.join(FIRST_NAMES)})\b"), like(before, rf"(?:{_TITLE}|{_INTRODUCTION})\s*$")]
        return votes, [length >= 8, like(before, rf"{_TITLE}\s*$"), like(value, r"\x20.*\x20"), like(before, r"[.!?]\s*$")]
    street = rf"(?:{_STREET}|straße|strasse|str\.|weg|platz|allee|gasse|rue|avenue|boulevard|place|chemin|Calle|Avenida|Plaza|Paseo)"
    votes = [like(value, r"[0-9]"), like(value, street), like(before, r"(?i)\b(?:address|adresse|anschrift|dirección|lives?|living|resides?|at|in|wohnt|habite|vive|to)\b[^.!?]{0,20}$")]
    return votes, [length >= 20, digits >= 4, like(value, ","), like(before, r"[:,]\s*$")]


N_LABELERS, N_FEATURES = 3, 4
_CANDIDATES = "array<struct<start: bigint, end: bigint, votes: struct<kind: string, labelers: array<int>, features: array<int>>>>"


def _proposed(text: Column, kind: str) -> Column:
    def judged(s: Column) -> Column:
        lead = F.regexp_extract(s["value"], f"^{_LEADS[kind]}", 0) if _LEADS[kind] else F.lit("")
        start = s["start"] + F.char_length(lead)
        value, before = F.substring(s["value"], F.char_length(lead) + 1, F.char_length(s["value"])), F.concat(s["before"], lead)
        votes, features = (F.array(*(x.cast("int") for x in signals)) for signals in _signals(kind, value, before))
        return F.struct(start.alias("start"), s["end"].alias("end"), F.struct(F.lit(kind).alias("kind"), votes.alias("labelers"), features.alias("features")).alias("votes"))

    return F.transform(_matches(text, PROPOSED[kind], PROPOSED[kind]), judged).cast(_CANDIDATES)


def candidates(text: Column) -> Column:
    """Spans that may be secrets, persons or addresses; ``votes`` has their kind, the labelers' votes and further features."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(*(_proposed(text, kind) for kind in LEARNED_KINDS))


@dataclass(frozen=True)
class SpanClassifier:
    """Log-odds that a candidate is personal data: for each kind a bias and a weight for each vote and feature."""

    weights: dict[str, tuple[float, ...]]

    def accepts(self, votes: Column) -> Column:
        signals = F.concat(votes["labelers"], votes["features"])
        accepted = F.lit(False)
        for kind, (bias, *weights) in self.weights.items():
            score = F.lit(bias)
            for k, w in enumerate(weights):
                score = score + signals[k] * w
            accepted = F.when(votes["kind"] == kind, score > 0).otherwise(accepted)
        return accepted


def _probability(score: float) -> float:
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, score))))


def estimated_labels(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The probability of personal data for each combination of votes, from how often the labelers agree.

    ``patterns`` counts the candidates with each combination.  At first a labeler is taken to
    fire on 80 % of personal data and on 20 % of the rest; this counts as much as ten candidates.
    """
    n_prior = 10
    hit, false, prior = [0.8] * N_LABELERS, [0.2] * N_LABELERS, 0.5
    belief: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes in patterns:
            score = math.log(prior / (1 - prior))
            score += sum(math.log(h / f) if v else math.log((1 - h) / (1 - f)) for v, h, f in zip(votes, hit, false))
            belief[votes] = _probability(score)
        yes = sum(n * belief[v] for v, n in patterns.items())
        no = sum(n * (1 - belief[v]) for v, n in patterns.items())
        prior = (yes + n_prior / 2) / (yes + no + n_prior)
        for k in range(N_LABELERS):
            # A labeler is never trusted less than at random, which keeps the two classes from changing places.
            hit[k] = (sum(n * belief[v] * v[k] for v, n in patterns.items()) + 0.8 * n_prior) / (yes + n_prior)
            false[k] = min((sum(n * (1 - belief[v]) * v[k] for v, n in patterns.items()) + 0.2 * n_prior) / (no + n_prior), hit[k])
    return belief


def _trained(examples: list[tuple[tuple[int, ...], float, float]], steps: int = 300) -> tuple[float, ...]:
    """Logistic regression on (signals, weight, probability of the label), with a slight pull of the weights to 0."""
    weights = [0.0] * (1 + N_LABELERS + N_FEATURES)
    total = sum(n for _, n, _ in examples) or 1.0
    for _ in range(steps):
        slope = [-0.001 * w for w in weights]
        for signals, n, label in examples:
            error = n / total * (label - _probability(weights[0] + sum(w for w, x in zip(weights[1:], signals) if x)))
            slope[0] += error
            for k, x in enumerate(signals, 1):
                slope[k] += error * x
        weights = [w + 2.0 * d for w, d in zip(weights, slope)]
    return tuple(weights)


def fit(votes: DataFrame) -> SpanClassifier:
    """Learn from all candidates, without labels; ``votes`` has a column of that name as in ``candidates``.

    They are counted by their signals first, so that the model is fitted on at most
    2 ** (N_LABELERS + N_FEATURES) rows for each kind.
    """
    counts = votes.groupBy("votes").agg(F.count("*").alias("n")).collect()
    weights = {}
    for kind in LEARNED_KINDS:
        rows = [(tuple(r["votes"]["labelers"]), tuple(r["votes"]["features"]), r["n"]) for r in counts if r["votes"]["kind"] == kind]
        patterns: dict[tuple[int, ...], int] = {}
        for labelers, _, n in rows:
            patterns[labelers] = patterns.get(labelers, 0) + n
        label = estimated_labels(patterns)
        weights[kind] = _trained([(labelers + features, n, label[labelers]) for labelers, features, n in rows])
    return SpanClassifier(weights)


def accepted(found: Column, base: Column, classifier: SpanClassifier) -> Column:
    """The candidates that the classifier accepts and that touch no base span."""
    known = F.concat(*(base[k] for k in BASE_KINDS))
    free = lambda s: ~F.exists(known, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    return F.filter(found, lambda s: classifier.accepts(s["votes"]) & free(s))


def labelled(base: Column, learned: Column | None = None) -> Column:
    """Spans as (kind, start, end), by kind in the order of BASE_KINDS and LEARNED_KINDS, then by start."""
    one = lambda kind: lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    spans = [F.transform(base[k], one(k)) for k in BASE_KINDS]
    if learned is not None:
        spans.append(F.transform(learned, lambda s: F.struct(s["votes"]["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))
    return F.concat(*spans)


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first stands for all."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def add(state: Column, s: Column) -> Column:
        new = s["start"] >= state["at"]
        gap = F.substring(text, (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        out = F.when(new, F.concat(state["out"], gap, F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    whole = F.aggregate(ordered, start, add, lambda s: F.concat(s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.char_length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
