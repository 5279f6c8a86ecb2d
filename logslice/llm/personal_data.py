"""Personal data in texts, by labelers that vote and a classifier that learns from their votes.

Patterns find spans that may be an e-mail address, an IP address, a card or
phone number, or a secret such as an access token. For each span, labelers say
yes, no or nothing: the exact pattern, a check of the value, a gazetteer, the
words before it, and what it touches. No span is labelled by hand:
expectation-maximisation over the votes of the whole corpus estimates how
reliable each labeler is, and the resulting probabilities train a logistic
classifier on the form of the spans.

Spans that pass the exact patterns are always reported. The classifier decides
on the others: numbers without a country code, shorter card numbers, addresses
written out as words, and secrets.
"""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone", "secret"]
SPANS = "array<struct<kind string, start int, end int, exact boolean, votes string, form int, probability double>>"
LABELERS = 5

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_PHONE = re.compile(r"(?<![0-9A-Za-z+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z-])")
_SPOKEN = re.compile(r"[(\[{]at[)\]}] ?[A-Za-z0-9-]++(?: ?[(\[{]dot[)\]}] ?|\.)[A-Za-z]{2,}| at [A-Za-z0-9-]++ dot [A-Za-z]{2,}")
_SECRET = re.compile(r"""[:="'] ?([A-Za-z0-9/+_-]{16,})""")

#: Top-level domains that addresses in texts often have.
DOMAINS = set("com org net edu gov mil int info biz io co me eu uk de fr es it nl be ch at pl se no dk fi pt ie cz gr ru ua tr us ca mx br ar au nz jp cn kr in za".split())
#: How the numbers of common card issuers begin.
ISSUERS = re.compile(r"4|5[1-5]|2[2-7]|3[47]|6011|65")
#: How the keys of common services begin.
SERVICES = ("AKIA", "ghp_", "gho_", "github_pat_", "glpat-", "sk-", "sk_live_", "xoxb-", "xoxp-", "AIza", "eyJ")
#: First parts of addresses that name no client: this network, private, loopback, link-local, multicast and reserved.
NO_CLIENT = ("0.", "10.", "127.", "169.254.", "192.168.", "255.")
#: Words that often stand before each kind.
BEFORE = {
    "email": re.compile(r"\b(e-?mail|mail|contact|write|address|from|to)\b"),
    "ip": re.compile(r"\b(ip|address|client|host|from|user|login|server)\b"),
    "card": re.compile(r"\b(card|visa|mastercard|amex|credit|debit|payment|pay)\b"),
    "phone": re.compile(r"\b(phone|tel|telephone|call|fax|mobile|cell|contact|whatsapp)\b"),
    "secret": re.compile(r"\b(token|secret|password|passwd|pwd|credentials?|auth|bearer)\b|key\b"),
}
#: Words before numbers and codes that concern nobody.
HARMLESS = re.compile(r"\b(version|isbn|issn|doi|order|item|part|serial|sha1|sha256|md5|commit|checksum|digest|uuid|example|invoice)\b")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    exact: bool
    passed: bool | None  # None if no exact pattern covers such a span


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(number: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) for d in number[-2::-2]]
    return (sum(int(d) for d in number[::-2]) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ to the left as far as its name goes, and to the right while the domain goes on."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def exact_spans(text: str) -> Iterator[Span]:
    """Matches of the exact patterns, from left to right for each kind; ``exact`` is whether the value is possible."""
    for start, end in emails(text):
        yield Span("email", start, end, True, True)
    for m in _IP.finditer(text):
        good = all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split("."))
        yield Span("ip", m.start(), m.end(), good, good)
    for m in _CARD.finditer(text):
        if m.end() - m.start() > 12:
            number = digits(m.group())
            good = 16 <= len(number) <= 19 and luhn(number)
            if good or 13 <= len(number) <= 19:
                yield Span("card", m.start(), m.end(), good, good if len(number) > 15 else None)
    for m in _PHONE.finditer(text):
        good = 8 <= len(digits(m.group())) <= 15
        yield Span("phone", m.start(), m.end(), good, good)


def possible_spans(text: str) -> Iterator[Span]:
    """Spans in forms that the exact patterns leave out."""
    for m in _LOCAL_PHONE.finditer(text):
        yield Span("phone", m.start(), m.end(), False, None)
    for m in _SPOKEN.finditer(text):
        start = m.start() - text.startswith(" ", m.start() - 1)
        name = start
        while name > 0 and text[name - 1] in _LOCAL:
            name -= 1
        if name < start:
            yield Span("email", name, m.end(), False, None)
    for m in _SECRET.finditer(text):
        if re.search("[0-9]", m.group(1)) and re.search("[A-Za-z]", m.group(1)):
            yield Span("secret", m.start(1), m.end(1), False, None)


def _says(yes: bool, no: bool) -> str:
    return "y" if yes else "n" if no else "-"


def votes(text: str, span: Span) -> str:
    """What each labeler says: ``y``, ``n`` or ``-``."""
    value, kind = text[span.start : span.end], span.kind
    number = digits(value)
    if kind == "email":
        check, known = "y", value.rsplit(".", 1)[-1].rsplit(" ", 1)[-1].lower() in DOMAINS
    elif kind == "ip":
        check, known = _says(not re.search(r"\b0[0-9]", value), True), not value.startswith(NO_CLIENT)
    elif kind == "card":
        check, known = _says(luhn(number), True), bool(ISSUERS.match(number))
    elif kind == "phone":
        check, known = _says(8 <= len(number) <= 15 and len(set(number)) > 2, True), value.startswith("+")
    else:
        check, known = _says(len(set(value)) >= 10, True), value.startswith(SERVICES)
    before = text[max(0, span.start - 40) : span.start].lower()
    harmless, cue = HARMLESS.search(before), BEFORE[kind].search(before)
    apart = not text[max(0, span.start - 1) : span.start].isalnum() and not text[span.end : span.end + 1].isalnum()
    exact = "-" if span.passed is None else _says(span.passed, True)
    return exact + check + _says(known, kind == "ip") + _says(bool(cue) and not harmless, bool(harmless)) + _says(apart, True)


def form(text: str, span: Span, said: str) -> int:
    """The form of a span as bits: its kind, whether its value checks, length, separators, letters, and what it touches."""
    value = text[span.start : span.end]
    bits = [span.kind == k for k in KINDS]
    bits += [said[1] == "y", len(value) >= 12, len(value) >= 20, bool(re.search("[ .()-]", value)), bool(re.search("[A-Za-z]", value)), said[3] == "y", said[4] == "y"]
    return sum(1 << i for i, b in enumerate(bits) if b)


FORM_BITS = len(KINDS) + 7


def fit_reliability(patterns: np.ndarray, weight: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of personal data for each row of votes (0 yes, 1 no, 2 nothing), by expectation-maximisation.

    It starts from labelers that are right four times in five when they say something. That belief keeps
    the weight of a tenth of all spans, so the two classes can't change places.
    """
    seen, weight = np.eye(3)[patterns], weight / weight.sum()
    believed = np.array([[0.64, 0.16, 0.2], [0.16, 0.64, 0.2]])
    rates, prior = np.repeat(believed[:, None], patterns.shape[1], axis=1), np.array([0.5, 0.5])
    for _ in range(rounds):
        log = np.log(prior) + np.einsum("prv,crv->pc", seen, np.log(rates))
        belief = np.exp(log - log.max(axis=1, keepdims=True))
        belief /= belief.sum(axis=1, keepdims=True)
        mass = weight[:, None] * belief
        rates = np.einsum("pc,prv->crv", mass, seen) + 0.05 * believed[:, None]
        rates /= rates.sum(axis=2, keepdims=True)
        prior = (mass.sum(axis=0) + 0.05) / 1.1
    return belief[:, 0]


def bits_of(forms: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(forms)), (forms[:, None] >> np.arange(FORM_BITS)) & 1]).astype(float)


def fit_classifier(forms: np.ndarray, belief: np.ndarray, weight: np.ndarray, steps: int = 25) -> np.ndarray:
    """Weights of a logistic model of ``belief``, by Newton's method with a small penalty."""
    x, weight = bits_of(forms), weight / weight.sum()
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (weight * (p - belief)) + 1e-4 * w
        w -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(len(w)), slope)
    return w


def _joined(spans: list[Span]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that the spans cover."""
    starts, ends = [], []
    for start, end in sorted((s.start, s.end) for s in spans):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def _spans(text: Column, model: np.ndarray | None, keep_from: float) -> Column:
    """All spans that may be personal data, or with a model those that are."""

    def found(value: str) -> list[dict]:
        exact = list(exact_spans(value))
        kept = [s for s in exact if s.exact]
        starts, ends = _joined(kept)
        out = []
        for s in [*exact, *possible_spans(value)]:
            near = bisect.bisect_left(starts, s.end) - 1
            if s.exact or near < 0 or ends[near] <= s.start:
                said = votes(value, s)
                out.append((s, said, form(value, s, said)))
        rows = []
        if out:
            chance = 1 / (1 + np.exp(-bits_of(np.array([o[2] for o in out])) @ model)) if model is not None else np.ones(len(out))
            for (s, said, bits), p in zip(out, chance.tolist()):
                if s.exact or p >= keep_from:
                    rows.append({"kind": s.kind, "start": s.start, "end": s.end, "exact": s.exact, "votes": said, "form": bits, "probability": p})
        return sorted(rows, key=lambda r: (KINDS.index(r["kind"]), r["start"]))

    @F.arrow_udf(SPANS)
    def spans(column: pa.Array) -> pa.Array:
        kinds = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_()), ("votes", pa.string()),
                 ("form", pa.int32()), ("probability", pa.float64())]
        return pa.array([found(t.as_py() or "") for t in column], pa.list_(pa.struct(kinds)))

    return spans.asNondeterministic()(text)


def train_detector(docs: DataFrame, text: str = "text") -> np.ndarray | None:
    """Learn from the votes on all spans of ``docs``; None if there are no spans to learn from."""
    span = docs.select(F.explode(_spans(F.col(text), None, 0)).alias("s"))
    counts = span.groupBy("s.votes", "s.form").count().toArrow()  # at most 3 ** LABELERS * 2 ** FORM_BITS rows, mostly a few hundred
    if not len(counts):
        return None
    patterns = np.array([["yn-".index(v) for v in p] for p in counts["votes"].to_pylist()])
    weight = counts["count"].to_numpy().astype(float)
    return fit_classifier(counts["form"].to_numpy(), fit_reliability(patterns, weight), weight)


def personal_data(text: Column, model: np.ndarray | None, keep_from: float = 0.8) -> Column:
    """The spans of personal data in a text, by kind and start: an array of structs, empty for a null text.

    ``start`` and ``end`` count characters from 0, the end excluded. ``exact``
    says that an exact pattern found the span; the others have at least the
    probability ``keep_from`` and overlap no exact one.
    """
    return _spans(text, model, keep_from if model is not None else 2.0)


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; of overlapping spans the first counts."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    joined = F.aggregate(
        ordered, start,
        lambda t, s: F.when(s["start"] < t["at"], t).otherwise(
            F.struct(F.concat(t["done"], F.substring(text, t["at"] + 1, s["start"] - t["at"]), F.lit("<"), s["kind"], F.lit(">")).alias("done"), s["end"].alias("at"))
        ),
    )
    return F.concat(joined["done"], F.substring(text, joined["at"] + 1, F.length(text)))
