"""Language identification by sparse multinomial logistic regression on character n-grams.

Features are TF-IDF weights of hashed n-grams of one to three characters. The weights are
trained with follow-the-regularised-leader and elastic-net penalties, which leave most at
zero, and the scores are calibrated by a temperature on rows kept out of training.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import text_slices, with_text_columns

BUCKETS = 1 << 14
MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
#: Letters, and number signs such as ``²`` that count as word characters too.
LETTER_LIKE = re.compile(r"[^\W\d_]")
UNDETERMINED = "und"


def has_letter(text: str) -> bool:
    """Whether the text has a letter of any script."""
    return any(found.group().isalpha() for found in LETTER_LIKE.finditer(text))


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a lower-cased text's n-grams, and how often each occurs."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    hashed, counts = np.zeros(len(codes), dtype=np.uint32), np.zeros(BUCKETS, dtype=np.int64)
    for size, multiplier in enumerate(MULTIPLIERS):
        hashed = (hashed[: len(codes) - size] ^ codes[size:]) * np.uint32(multiplier)
        counts += np.bincount(hashed >> np.uint32(18), minlength=BUCKETS)
        if len(hashed) < 2:
            break
    used = np.flatnonzero(counts)
    return used, counts[used]


def inverse_document_frequencies(docs: DataFrame, text_column: str) -> np.ndarray:
    """Smoothed IDF of every bucket over all texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(BUCKETS, dtype=np.int64), 0
        for batch in batches:
            for part in text_slices(batch, text_column):
                for text in pc.fill_null(part.column(text_column), "").to_pylist():
                    seen[ngram_counts(text)[0]] += 1
                    total += 1
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, BUCKETS)), pa.array(np.append(seen[used], total))], names=["bucket", "n"])

    sums = docs.select(text_column).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    found = np.zeros(BUCKETS + 1)
    for bucket, n in sums:
        found[bucket] = n
    return np.log((1 + found[BUCKETS]) / (1 + found[:BUCKETS])) + 1


@dataclass
class LanguageModel:
    """The languages, a weight for each bucket and language, and the temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def features(self, used: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The TF-IDF weights of a text's buckets, of length one together."""
        values = (1 + np.log(counts)) * self.idf[used]
        return values / max(float(np.linalg.norm(values)), 1e-12)

    def probabilities(self, text: str) -> np.ndarray:
        """The calibrated probability of each language."""
        used, counts = ngram_counts(text)
        values = self.features(used, counts)
        return _softmax((values @ self.weights[used] + self.bias) / self.temperature)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit_language_model(
    grams: list[tuple[np.ndarray, np.ndarray]],
    labels: list[str],
    idf: np.ndarray,
    epochs: int = 3,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.02,
) -> LanguageModel:
    """Train on the n-gram counts of labelled texts; every fifth only sets the temperature."""
    languages = sorted(set(labels))
    model = LanguageModel(languages, idf, np.zeros((BUCKETS, len(languages))), np.zeros(len(languages)))
    rows = [(used, model.features(used, counts)) for used, counts in grams]
    wanted = np.array([languages.index(x) for x in labels], dtype=np.int64)
    held = np.arange(len(rows)) % 5 == 4
    sums, squares = np.zeros_like(model.weights), np.zeros_like(model.weights)
    bias_squares = np.zeros(len(languages))
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(np.flatnonzero(~held)):
            used, values = rows[i]
            z, n, w = sums[used], squares[used], model.weights[used]
            error = _softmax(values @ w + model.bias)
            error[wanted[i]] -= 1
            step = np.outer(values, error)
            grown = n + step**2
            z += step - (np.sqrt(grown) - np.sqrt(n)) / alpha * w
            sums[used], squares[used] = z, grown
            model.weights[used] = np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(grown)) / alpha + l2), 0)
            bias_squares += error**2
            model.bias -= 0.1 * error / (1 + np.sqrt(bias_squares))
    check = np.flatnonzero(held)
    if len(check):
        scores = np.array([rows[i][1] @ model.weights[rows[i][0]] + model.bias for i in check])
        own = np.arange(len(check)), wanted[check]
        loss = {t: -np.log(_softmax(scores / t)[own] + 1e-12).sum() for t in np.geomspace(0.05, 5, 60)}
        model.temperature = float(min(loss, key=loss.get))
    return model


def train_language_model(
    docs: DataFrame, train_on: Column, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang", max_rows: int = 4000
) -> LanguageModel | None:
    """Train on at most ``max_rows`` labelled rows for which ``train_on`` holds.

    The rows are those with the smallest hashes of their ids, so a sample of all that
    qualify; of rows that share an id one is taken, and those without an id aren't. IDF
    weights come from every row that qualifies, and nothing is learned from others.
    Without a row to learn from, as in an empty table, there is no model.
    """
    labelled = docs.filter(train_on & F.col(lang_column).isNotNull() & F.col(text_column).isNotNull())
    labelled = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang"))
    # The ids are chosen without their texts, and only n-gram counts of these reach the driver.
    chosen = labelled.filter("id is not null").select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(max_rows)
    sample = labelled.join(F.broadcast(chosen), "id").groupBy("id").agg(F.min(F.struct("lang", "text")).alias("row"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                grams = [ngram_counts(text) for text in part.column("text").to_pylist()]
                packed = [[a.astype(np.uint32).tobytes() for a in arrays] for arrays in zip(*grams)]
                yield pa.RecordBatch.from_arrays([part.column("place"), part.column("lang"), *map(pa.array, packed)], names=["place", "lang", "used", "counts"])

    rows = sample.select(F.xxhash64("id").alias("place"), "row.lang", "row.text")
    found = sorted(rows.mapInArrow(count, "place long, lang string, used binary, counts binary").collect())
    if not found:
        return None
    grams = [(np.frombuffer(used, np.uint32), np.frombuffer(counts, np.uint32)) for _, _, used, counts in found]
    return fit_language_model(grams, [lang for _, lang, _, _ in found], inverse_document_frequencies(labelled, "text"))


def identify_language(
    docs: DataFrame, model: LanguageModel | None, text_column: str = "text", returned: list[str] | None = None
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its probability) to the ``returned`` columns.

    Texts that are NULL or have no letter are ``und`` with score 0, as are all without a
    model. Of languages that are equally likely the first by name is taken, so repeated rows
    get the same. Columns of ``docs`` with these names are replaced, and an empty table
    gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute() -> Callable[[pa.Array], dict]:
        model = shared.value

        def predict(text: str) -> tuple[str, float]:
            if model is None or not has_letter(text):
                return UNDETERMINED, 0.0
            found = model.probabilities(text)
            best = int(found.argmax())
            return model.languages[best], float(found[best])

        def run(texts: pa.Array) -> dict:
            found = [predict(t) for t in texts.to_pylist()]
            return {"lang_pred": [x for x, _ in found], "score": [s for _, s in found]}

        return run

    return with_text_columns(docs, text_column, "lang_pred string, score double", compute, returned)
