"""Toxicity scores that don't depend on which group a text mentions.

A logistic regression on the words and word beginnings of a text.  While fitting,
every labelled text that mentions a group is paired with copies that mention another
group, or none, instead; a change of the score between the two is penalised.  So a
neutral sentence isn't marked down for the group it speaks of, even if the labelled
texts mention that group mostly in insults.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.sampling import sample_per_class

#: Texts to learn from (half of them per label), and features kept.
MOST_TEXTS = 8000
MOST_FEATURES = 1500
#: The most that the bias may be when both labels are equally likely.  It is below 0, so
#: that a text without any telling word isn't toxic.
MOST_BIAS = -1.0

#: Words that name groups of people; those of one line can stand for each other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "african", "arab", "latino"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("deaf", "blind", "disabled", "autistic"),
)

_words = re.compile(r"[^\W\d_]+").findall
_BUCKETS = 1 << 21
_PREFIXES = (4, 5, 6)


def words_of(text: str) -> set[str]:
    return set(_words(text.lower()))


def features(words: set[str]) -> set[str]:
    """Words, and their first letters marked with a hyphen."""
    found = set(words)
    for n in _PREFIXES:
        found.update(w[:n] + "-" for w in words if len(w) > n)
    return found


@dataclass
class ToxicityModel:
    weights: Mapping[str, float] = field(default_factory=dict)
    bias: float = -10.0

    def __post_init__(self) -> None:
        marked = {w for w in self.weights if w.endswith("-")}
        self._whole = {w: self.weights[w] for w in self.weights.keys() - marked}
        self._begun = {n: {w[:-1]: self.weights[w] for w in marked if len(w) == n + 1} for n in _PREFIXES}

    def score(self, text: str | None) -> float:
        words = words_of(text or "")
        odds = self.bias + sum(map(self._whole.__getitem__, self._whole.keys() & words))
        for n, begun in self._begun.items():
            odds += sum(map(begun.__getitem__, begun.keys() & {w[:n] for w in words if len(w) > n}))
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def _hashed(found: Iterable[str]) -> np.ndarray:
    return np.unique(np.fromiter((zlib.crc32(f.encode()) % _BUCKETS for f in found), np.int64))


def _one_of_each(texts: Sequence[str]) -> list[int]:
    """Rows of the texts, with one of those that are nearly the same.

    Texts with the same three smallest hashed word pairs count as nearly the same; one
    pair alone may be a common phrase of unrelated texts.  Without this, a text with many
    copies would make all its words look telling.
    """
    seen: dict[tuple[int, ...], int] = {}
    for row, text in enumerate(texts):
        words = text.lower().split()
        pairs = {zlib.crc32(f"{a} {b}".encode()) for a, b in zip(words, words[1:], strict=False)}
        seen.setdefault(tuple(sorted(pairs)[:3]) or (zlib.crc32(text.encode()),), row)
    return list(seen.values())


def _telling(texts: Sequence[str], labels: np.ndarray) -> set[str]:
    """The features whose presence goes with the label most surely, however few texts there are."""
    present = np.zeros((2, _BUCKETS))
    for text, label in zip(texts, labels, strict=True):
        present[int(label), _hashed(features(words_of(text)))] += 1
    n = np.array([(~labels).sum(), labels.sum()], float)
    share = present.sum(axis=0) / n.sum()
    spread = np.maximum(share * (1 - share), 1e-9)
    chi2 = (present[1] / n[1] - present[0] / n[0]) ** 2 / (spread * (1 / n[0] + 1 / n[1]))
    best = np.argsort(-chi2, kind="stable")[:MOST_FEATURES]
    chosen = {int(b) for b in best[chi2[best] > 0]}
    names: Counter[str] = Counter()
    for text in texts:
        names.update(f for f in features(words_of(text)) if zlib.crc32(f.encode()) % _BUCKETS in chosen)
    return {f for f, _ in sorted(names.items(), key=lambda x: (-x[1], x[0]))[:MOST_FEATURES]}


def _swapped(words: set[str], groups: Sequence[Sequence[str]]) -> Iterator[set[str]]:
    """The text's words with each group mention swapped for the others and for none."""
    for group in groups:
        for term in words.intersection(group):
            yield words - {term}
            yield from (words - {term} | {other} for other in group if other != term)


def fit_toxicity(
    texts: Sequence[str],
    labels: Sequence[int],
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    fairness: float = 10.0,
    toxic_share: float = 0.5,
    steps: int = 400,
) -> ToxicityModel:
    """``fairness`` weighs the penalty on score changes between swapped texts.

    ``toxic_share`` is the share of toxic texts to expect; the bias is set for it.
    Without both labels nothing tells toxic texts from others, and all score near 0.
    """
    rows = _one_of_each(texts)
    marks = np.array([labels[r] for r in rows], bool)
    if marks.all() or not marks.any():
        return ToxicityModel()
    texts = [texts[r] for r in rows]
    terms = {t for group in identity_terms for t in group}
    names = sorted(_telling(texts, marks) | features(terms))
    column = {f: i for i, f in enumerate(names)}

    def vector(found: set[str]) -> np.ndarray:
        out = np.zeros(len(names), np.float32)
        out[[column[f] for f in found & column.keys()]] = 1
        return out

    inputs = np.stack([vector(features(words_of(t))) for t in texts])
    changes = np.zeros((len(names), len(names)))  # sum of outer products of all changes
    pairs = 0
    for row in np.flatnonzero(inputs[:, [column[t] for t in sorted(terms)]].any(axis=1)) if terms else ():
        for other in _swapped(words_of(texts[row]), identity_terms):
            change = vector(features(other)) - inputs[row]
            at = np.flatnonzero(change)
            changes[np.ix_(at, at)] += np.outer(change[at], change[at])
            pairs += 1
    changes *= fairness / max(1, pairs)
    balance = np.where(marks, 0.5 / marks.mean(), 0.5 / (~marks).mean())
    weights, bias, speed = np.zeros(len(names)), 0.0, np.zeros(len(names))
    # Gradient steps scaled by a bound on the curvature, in which the penalty enters exactly.
    curvature = 0.25 * float(np.vdot(inputs, inputs)) / len(texts) + 0.25
    scaled = np.linalg.inv((curvature + 1e-4) * np.eye(len(names)) + changes)
    for _ in range(steps):
        miss = balance * (1 / (1 + np.exp(-np.clip(inputs @ weights.astype(np.float32) + bias, -30, 30))) - marks)
        gradient = inputs.T @ miss.astype(np.float32) / len(texts) + changes @ weights + 1e-4 * weights
        speed = 0.9 * speed - scaled @ gradient
        weights += speed
        bias = min(bias - miss.mean() / curvature, MOST_BIAS)
    share = min(max(toxic_share, 0.01), 0.99)
    kept = {f: float(w) for f, w in zip(names, weights, strict=True) if abs(w) > 1e-6}
    return ToxicityModel(kept, float(bias + np.log(share / (1 - share))))


def learn_toxicity(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit on a sample of up to ``MOST_TEXTS`` texts, in one task.

    NULL labels are left out and NULL texts count as empty.  Without both labels, the
    model gives every text a score near 0.
    """
    rows = labelled.select(
        F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), F.col(label_col).cast("int").alias("toxic")
    ).where("toxic IS NOT NULL")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = sorted(p for b in batches for p in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True))
        if pairs:
            model = fit_toxicity([t for t, _ in pairs], [y for _, y in pairs], identity_terms)
            names, weights = list(model.weights), list(model.weights.values())
            kind = pa.schema([("names", pa.list_(pa.string())), ("weights", pa.list_(pa.float64())), ("bias", pa.float64())])
            yield pa.RecordBatch.from_pylist([{"names": names, "weights": weights, "bias": model.bias}], kind)

    sample = sample_per_class(rows, "toxic", "id", MOST_TEXTS).select("text", "toxic")
    made = sample.repartition(1).mapInArrow(fit, "names array<string>, weights array<double>, bias double").first()
    return ToxicityModel(dict(zip(made.names, made.weights, strict=True)), made.bias) if made else ToxicityModel()


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``score`` from 0 to 1, ``predicted`` (1 from 0.5).

    Reads the whole text and nothing else; a NULL text counts as empty.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(t.as_py()) for t in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    made = rows.mapInArrow(score, f"id {kind}, score double")
    return made.select(F.col("id").alias(id_col), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
