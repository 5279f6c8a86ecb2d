"""Language of a text, found family first and then among the languages of the family.

A text is described by the shares of its hashed letter triples. Linear
support vector machines tell the families apart, and others, one for each
pair of languages, tell the close relatives within a family apart. They are
trained by Spark on labelled rows, about ``rows_per_language`` of each
language, chosen by the hash of the text. The result is a table of weights,
so a whole text of any length is scored by adding up the weights of its
triples.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logslice.llm.components import settled
from logslice.llm.words import Texts, text_blocks

BUCKETS = 2048
ROWS_PER_LANGUAGE = 500

#: Languages by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}

_BYTES = np.arange(256)
_LETTERS = np.where(((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80), _BYTES, 0).astype(np.uint32)


class Separator(NamedTuple):
    """A machine that tells ``positive`` (margin above 0) from ``negative``."""

    positive: str
    negative: str
    weights: np.ndarray
    intercept: float


class LanguageModel(NamedTuple):
    """``members`` has the languages of each family; ``separators`` those between families and within each."""

    members: dict[str, list[str]]
    separators: dict[str | None, list[Separator]]


def family_of(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes), language)


def letter_triples(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The text and the bucket of every run of three bytes around a letter; other characters count as gaps."""
    letters = np.concatenate([[0], _LETTERS[texts.data], [0]]).astype(np.uint32)
    code = letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA77) + letters[2:] * np.uint32(0xC2B2AE3D)
    code ^= code >> np.uint32(15)
    at = np.flatnonzero(letters[1:-1])
    text = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(np.searchsorted(at, texts.offsets)))
    return text, (code[at] * np.uint32(0x27D4EB2F)) >> np.uint32(21)


def _lowered(column: pa.Array) -> pa.Array:
    return pc.utf8_lower(column.cast(pa.large_string()).fill_null(""))


def _triple_shares(text: Column) -> Column:
    @F.arrow_udf("array<float>")
    def shares(column: pa.Array) -> pa.Array:
        rows = []
        for texts in text_blocks(_lowered(column)):
            text, bucket = letter_triples(texts)
            bounds = np.searchsorted(text, np.arange(len(texts.offsets)))
            for a, b in zip(bounds[:-1], bounds[1:]):
                rows.append((np.bincount(bucket[a:b], minlength=BUCKETS) / max(1, b - a)).astype(np.float32))
        return pa.array(rows, pa.list_(pa.float32()))

    return shares.asNondeterministic()(text)


def _separate(rows: DataFrame, label: str, names: list[str]) -> list[Separator]:
    machine = LinearSVC(maxIter=15, regParam=1e-3, featuresCol="features", labelCol="target")
    out = []
    for a, b in combinations(sorted(names), 2):
        pair = rows.where(F.col(label).isin(a, b)).select("features", (F.col(label) == a).cast("double").alias("target"))
        fitted = machine.fit(pair)
        out.append(Separator(a, b, fitted.coefficients.toArray().astype(np.float32), float(fitted.intercept)))
    return out


def train_languages(docs: DataFrame, text: str = "text", language: str = "lang",
                    rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn from the rows that have a language and a text.

    About ``rows_per_language`` rows of each language are used, or all if it
    has fewer. They are chosen row by row, so a text with many copies is
    neither left out nor taken as a whole. With one language every text is
    predicted to have it, with none every text is ``und``.
    """
    known = docs.where(F.col(language).isNotNull() & F.col(text).rlike(r"\p{L}")).select(F.col(text).alias("text"), F.col(language).alias("language"))
    counts = {r["language"]: r["count"] for r in known.groupBy("language").count().collect()}
    members: dict[str, list[str]] = {}
    for code in sorted(counts):
        members.setdefault(family_of(code), []).append(code)
    if len(counts) < 2:
        return LanguageModel(members, {})
    shares = F.create_map(*(F.lit(x) for c, n in counts.items() for x in (c, min(1.0, rows_per_language / n))))
    families = F.create_map(*(F.lit(x) for c in counts for x in (c, family_of(c))))
    chosen = known.where(F.pmod(F.xxhash64("text", F.monotonically_increasing_id()), F.lit(1_000_003)) < shares[F.col("language")] * 1_000_003)
    rows = settled(chosen.select("language", families[F.col("language")].alias("family"), array_to_vector(_triple_shares(F.col("text"))).alias("features")))
    separators: dict[str | None, list[Separator]] = {None: _separate(rows, "family", list(members))}
    for family, codes in members.items():
        separators[family] = _separate(rows, "language", codes)
    return LanguageModel(members, separators)


def _choose(names: list[str], separators: list[Separator], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The name that wins most pairs for each text (ties: by summed margins), and how sure that is, from 0 to 1."""
    if len(names) == 1:
        return np.zeros(len(margins), int), np.ones(len(margins))
    total, sure = np.zeros((len(margins), len(names))), np.ones((len(margins), len(names)))
    for i, s in enumerate(separators):
        a, b, chance = names.index(s.positive), names.index(s.negative), 1 / (1 + np.exp(-2 * np.clip(margins[:, i], -50, 50)))
        total[:, a] += (margins[:, i] > 0) + 1e-3 * np.tanh(margins[:, i])
        total[:, b] += (margins[:, i] <= 0) - 1e-3 * np.tanh(margins[:, i])
        sure[:, a] = np.minimum(sure[:, a], chance)
        sure[:, b] = np.minimum(sure[:, b], 1 - chance)
    best = total.argmax(axis=1)
    return best, sure[np.arange(len(best)), best]


def identify_language(text: Column, model: LanguageModel) -> Column:
    """A struct ``(lang_pred, score)`` for a text column; ``und`` and 0 for a null and a text without letters."""
    groups = [(None, sorted(model.members))] + [(f, model.members[f]) for f in sorted(model.members)]
    machines = [s for name, _ in groups for s in model.separators.get(name, [])]
    weights = np.stack([s.weights for s in machines], axis=1) if machines else np.zeros((BUCKETS, 0), np.float32)
    intercepts = np.array([s.intercept for s in machines])

    def predict(texts: Texts) -> tuple[list[str], list[float]]:
        text, bucket = letter_triples(texts)
        n_texts = len(texts.offsets) - 1
        counts = np.bincount(text, minlength=n_texts)
        margins = np.stack(
            [np.bincount(text, weights[bucket, i], n_texts) / np.maximum(1, counts) for i in range(len(machines))] or [counts * 0.0], axis=1
        )[:, : len(machines)] + intercepts
        column, choices = 0, {}
        for name, names in groups:
            own = model.separators.get(name, [])
            choices[name] = _choose(names, own, margins[:, column : column + len(own)])
            column += len(own)
        family, sure = choices[None]
        names, scores = [], []
        for i in range(n_texts):
            if not counts[i] or not _has_letter(texts.data[texts.offsets[i] : texts.offsets[i + 1]]):
                names.append("und")
                scores.append(0.0)
                continue
            chosen = groups[0][1][family[i]]
            member, within = choices[chosen]
            names.append(model.members[chosen][member[i]])
            scores.append(float(sure[i] * within[i]))
        return names, scores

    @F.arrow_udf("lang_pred string, score double")
    def identify(column: pa.Array) -> pa.Array:
        names, scores = [], []
        for texts in text_blocks(_lowered(column)):
            if model.members:
                more = predict(texts)
            else:
                more = ["und"] * (len(texts.offsets) - 1), [0.0] * (len(texts.offsets) - 1)
            names += more[0]
            scores += more[1]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return identify.asNondeterministic()(text)


def _has_letter(data: np.ndarray) -> bool:
    """Whether lower-cased UTF-8 has a letter: a-z, or a letter beyond ASCII."""
    if ((data >= 0x61) & (data <= 0x7A)).any():
        return True
    return any(map(str.isalpha, data.tobytes().decode("utf-8", "replace")))
