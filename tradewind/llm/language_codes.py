"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  One linear classifier per bit, on frequencies
of hashed byte trigrams, says which side of that bit a text is on and how surely.
Decoding picks the codeword with the least loss against all bits; where it has less
than half of the odds, the text is marked ambiguous.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.sampling import sample_per_class

#: Hashed trigram features, and the number of texts to learn from, shared out evenly
#: among the languages.
FEATURES = 1 << 13
MOST_TEXTS = 2400
UNDETERMINED = "und"

#: Bytes for the trigrams: letters in lower case, one blank for everything else.
_FOLD = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
_SLICE = 1 << 20


def has_letter(text: str) -> bool:
    """Whether any character is a letter; signs such as a raised two or a Roman numeral are not."""
    return any(map(str.isalpha, text))


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """One row of -1 and 1 per language, as far apart as can be had.

    Up to five languages get every distinct way to split them; more get the best of
    many random codes of about ten bits per doubling.
    """
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 5:
        splits = np.arange(1, 2 ** (languages - 1))
        return 1.0 - 2.0 * (splits >> np.arange(languages)[:, None] & 1)
    bits = math.ceil(10 * math.log2(languages))
    random = np.random.default_rng(seed)
    codes = (random.choice([-1.0, 1.0], (languages, bits)) for _ in range(200))
    return max(codes, key=lambda c: -(c @ c.T - 2 * bits * np.eye(languages)).max())


def trigram_codes(text: str) -> Iterator[np.ndarray]:
    """Hashed trigrams of a text, in slices."""
    data = f" {text} ".lower().encode().translate(_FOLD)
    for start in range(0, len(data) - 2, _SLICE):
        b = np.frombuffer(data, np.uint8, min(_SLICE + 2, len(data) - start), start).astype(np.uint32)
        codes = b[:-2] << 16 | b[1:-1] << 8 | b[2:]
        codes = codes[(codes & 0xFFFF) != 0x2020]  # runs of blanks say nothing
        yield (codes * np.uint32(2654435761) >> np.uint32(19)).astype(np.int64)


@dataclass
class LanguageModel:
    """Languages, their codewords, and weights per feature and bit, the bias last."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def decode(self, text: str | None) -> tuple[str, float, bool]:
        """Language, confidence from 0 to 1, and whether no language stands out."""
        if not self.languages or not text or not has_letter(text):
            return UNDETERMINED, 0.0, False
        total, n = np.zeros(self.codes.shape[1]), 0
        for codes in trigram_codes(text):
            total += self.weights[codes].sum(axis=0)
            n += len(codes)
        margins = total / n + self.weights[-1]
        loss = np.logaddexp(0, -self.codes * margins).sum(axis=1)
        odds = np.exp(loss.min() - loss)
        odds /= odds.sum()
        best = int(odds.argmax())
        return self.languages[best], float(odds[best]), bool(odds[best] < 0.5)


def any_language() -> LanguageModel:
    """A model for when no language is known: it takes all texts with a letter for one."""
    return LanguageModel(["any"], codewords(1), np.zeros((FEATURES + 1, 1)))


def fit_languages(texts: Sequence[str], languages: Sequence[str], steps: int = 100) -> LanguageModel:
    """Logistic regression for every bit of the codewords."""
    names = sorted(set(languages))
    codes = codewords(len(names))
    inputs = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in enumerate(texts):
        for trigrams in trigram_codes(text):
            inputs[row] += np.bincount(trigrams, minlength=FEATURES)
        inputs[row] /= max(1.0, inputs[row].sum())
    scale = np.sqrt(np.einsum("ij,ij->j", inputs, inputs) / len(texts)) + 1e-4
    inputs /= scale
    wanted = codes[np.searchsorted(names, languages)] > 0
    weights, bias = np.zeros((FEATURES, codes.shape[1]), np.float32), np.zeros(codes.shape[1], np.float32)
    speed = np.zeros_like(weights)
    rate = 4.0 / max(1.0, float(np.vdot(inputs, inputs)) / len(texts))
    for _ in range(steps):
        miss = (1 / (1 + np.exp(-np.clip(inputs @ weights + bias, -30, 30))) - wanted).astype(np.float32)
        speed = 0.9 * speed - rate * (inputs.T @ miss / len(texts) + 1e-6 * weights)
        weights += speed
        bias -= 0.1 * miss.mean(axis=0)
    return LanguageModel(names, codes, np.vstack([weights / scale[:, None], bias]))


def learn_languages(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Fit on a sample of up to ``MOST_TEXTS`` texts, in one task.

    Rows whose language or text is NULL, or whose text has no letter, are left out.
    Without any row, the model finds every text undetermined.
    """
    rows = labelled.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).where("lang IS NOT NULL")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = [p for b in batches for p in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True)]
        pairs = sorted((lang, text) for text, lang in pairs if text and has_letter(text))
        if pairs:
            model = fit_languages([t for _, t in pairs], [lang for lang, _ in pairs])
            weights = model.weights.astype(np.float32).tobytes()
            yield pa.RecordBatch.from_pylist([{"languages": model.languages, "weights": weights}])

    sample = sample_per_class(rows, "lang", "id", MOST_TEXTS).select("text", "lang")
    made = sample.repartition(1).mapInArrow(fit, "languages array<string>, weights binary").first()
    if made is None:
        return LanguageModel([], codewords(0), np.zeros((FEATURES + 1, 1)))
    codes = codewords(len(made.languages))
    weights = np.frombuffer(made.weights, np.float32).reshape(FEATURES + 1, codes.shape[1])
    return LanguageModel(list(made.languages), codes, weights)


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: id, ``lang_pred``, ``score`` and ``ambiguous``.

    Reads the whole text and nothing else.  A text that is NULL or has no letter is
    ``und`` with score 0.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.decode(t.as_py()) for t in batch.column(1)]
            columns = [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "lang_pred", "score", "ambiguous"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    made = rows.mapInArrow(identify, f"id {kind}, lang_pred string, score double, ambiguous boolean")
    return made.withColumnRenamed("id", id_col)
