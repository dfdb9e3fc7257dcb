"""Language of texts by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies come from all labelled documents.  The weights are fitted on a bounded
sample of them with follow-the-regularised-leader and elastic-net penalties, which keep most
weights at zero; a part of the sample that is not fitted then sets a temperature, so that
scores can be read as probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvcohort.llm.words import slices
from pvcohort.sources.tables import read_table

ORDERS = (1, 2, 3)
FEATURE_BITS = 16
#: Labelled documents of each language that the weights are fitted on, at most.
SAMPLE_PER_LANGUAGE = 1_500
EXCERPT_WORDS = 6
UNDETERMINED = "und"
CHUNK = 1 << 18

_factors = np.array([2654435761, 2246822519, 3266489917], np.uint32)
_word_character = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    """True for letters of any script; signs for numbers, such as a half or a circled one, are none."""
    return any(m.group().isalpha() for m in _word_character.finditer(text))


def _characters(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, lower-cased and padded with spaces, and where each text begins."""
    padded = [f" {t.lower()}  " for t in texts]
    first = np.concatenate([[0], np.cumsum([len(t) for t in padded])]).astype(np.int64)
    return np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32), first


def _features(characters: np.ndarray, order: int) -> np.ndarray:
    """The feature of the n-gram that begins at each character."""
    n = len(characters) - order + 1
    h = np.full(n, order * 40503, np.uint32)
    for k in range(order):
        h = (h ^ characters[k: k + n]) * _factors[k]
        h ^= h >> np.uint32(15)
    return (h * np.uint32(2654435769)) >> np.uint32(32 - FEATURE_BITS)


def text_features(texts: Sequence[str]) -> Iterator[np.ndarray]:
    """All features of each text, repeats included."""
    characters, first = _characters(texts)
    by_order = [_features(characters, n) for n in ORDERS]
    for a, b in zip(first.tolist(), first[1:].tolist()):
        yield np.concatenate([f[a: b - n + 1] for f, n in zip(by_order, ORDERS)])


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # features x languages, document frequencies worked in
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: Sequence[str]) -> np.ndarray:
        """Linear scores; they add up over a text, so long texts are read in chunks."""
        characters, first = _characters(texts)
        total, count = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for order in ORDERS:
            ends = first[1:] - order + 1
            count += ends - first[:-1]
            for at in range(0, len(characters) - order + 1, CHUNK):
                part = self.weights[_features(characters[at: at + CHUNK + order - 1], order)]
                a, b = np.clip(first[:-1] - at, 0, len(part)), np.clip(ends - at, 0, len(part))
                some = np.flatnonzero(a < b)
                cuts = np.stack([a[some], b[some]], 1).ravel()
                padded = np.concatenate([part, np.zeros((1, part.shape[1]), part.dtype)])
                total[some] += np.add.reduceat(padded, cuts, dtype=np.float64)[::2]
        return total / count[:, None] + self.bias

    def predict(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of the likeliest language and its probability."""
        p = _softmax(self.logits(texts) / self.temperature)
        return p.argmax(1), p.max(1)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit(texts: Sequence[str], labels: Sequence[str], frequency: np.ndarray, n_docs: int, epochs: int = 3,
        alpha: float = 1.0, beta: float = 1.0, l1: float = 1e-3, l2: float = 1e-4, seed: int = 3) -> LanguageModel:
    """Fit weights to labelled texts; ``frequency`` counts the documents that have each feature.

    Each text is learned whole and, so that short texts are known too, as a short excerpt.
    """
    rng, languages = np.random.default_rng(seed), sorted(set(labels))
    inverse = np.log((1 + n_docs) / (1 + frequency)) + 1
    excerpts = []
    for t in texts:
        words = t.split()
        at = rng.integers(0, max(1, len(words)))
        excerpts.append(" ".join(words[at: at + 1 + rng.integers(0, EXCERPT_WORDS)]))
    target = np.array([languages.index(x) for x in labels] * 2)
    rows = []
    for f in (f for part in _parts([*texts, *excerpts]) for f in text_features(part)):
        ids, n = np.unique(f, return_counts=True)
        x = n / len(f) * inverse[ids]
        norm = np.sqrt(np.sum(x * x))
        rows.append((np.append(ids, 1 << FEATURE_BITS).astype(np.int32), np.append(x / norm, 1.0).astype(np.float32), norm))
    aside = np.arange(len(rows)) % len(texts) % 5 == 0
    shape = ((1 << FEATURE_BITS) + 1, len(languages))
    z, n, one = np.zeros(shape), np.zeros(shape), np.eye(len(languages))

    def weights(ids):
        return np.where(np.abs(z[ids]) > l1, (np.sign(z[ids]) * l1 - z[ids]) / ((beta + np.sqrt(n[ids])) / alpha + l2), 0)

    for _ in range(epochs):
        for i in rng.permutation(np.flatnonzero(~aside)).tolist():
            ids, x, _ = rows[i]
            w = weights(ids)
            g = x[:, None] * (_softmax(x @ w) - one[target[i]])
            grown = n[ids] + g * g
            z[ids] += g - (np.sqrt(grown) - np.sqrt(n[ids])) / alpha * w
            n[ids] = grown
    # A text is scored by the mean over its n-grams; the usual norm of a text's vector brings it to scale.
    w, scale = weights(slice(None)), float(np.median([r[2] for r in rows]))
    model = LanguageModel(languages, (w[:-1] * inverse[:, None] / scale).astype(np.float32), w[-1])
    check = np.flatnonzero(aside)
    if len(check):
        every = [*texts, *excerpts]
        logits = np.concatenate([model.logits(part) for part in _parts([every[i] for i in check])])
        loss = {t: -np.log(_softmax(logits / t)[np.arange(len(check)), target[check]] + 1e-12).mean()
                for t in np.geomspace(0.05, 10, 60)}
        model.temperature = min(loss, key=loss.get)
    return model


def learn_languages(docs: DataFrame, lang: str = "lang", text: str = "text",
                    sample: int = SAMPLE_PER_LANGUAGE, key: str = "doc_id") -> LanguageModel | None:
    """A model from the rows that have a text and a label; None when there are none.

    ``key`` tells documents with equal texts apart, so that each is drawn by itself.
    """
    rows = docs.select(F.col(key).cast("string").alias("key"), F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency, seen = np.zeros(1 << FEATURE_BITS, np.int64), np.zeros(1 << FEATURE_BITS, bool)
        languages: dict[str, int] = {}
        for batch in batches:
            for x in batch.column(0).value_counts().to_pylist():
                languages[x["values"]] = languages.get(x["values"], 0) + x["counts"]
            for a, b in slices(batch.column(1), CHUNK):
                for f in text_features(batch.column(1).slice(a, b - a).to_pylist()):
                    seen[f] = True
                    found = np.flatnonzero(seen)
                    frequency[found] += 1
                    seen[found] = False
        used = np.flatnonzero(frequency)
        names = [None] * len(used) + list(languages)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*used.tolist(), *[-1] * len(languages)], pa.int64()), pa.array(names, pa.string()),
             pa.array([*frequency[used].tolist(), *languages.values()], pa.int64())], ["feature", "lang", "n"])

    counts = (rows.select("lang", "text").mapInArrow(count, "feature bigint, lang string, n bigint")
              .groupBy("feature", "lang").agg(F.sum("n").alias("n")).toPandas())
    of_lang = counts[counts["feature"] < 0].set_index("lang")["n"]
    if of_lang.empty:
        return None
    frequency = np.zeros(1 << FEATURE_BITS)
    features = counts[counts["feature"] >= 0]
    frequency[features["feature"].to_numpy(np.int64)] = features["n"]
    share = F.create_map(*[F.lit(x) for name, n in of_lang.items() for x in (name, min(1.0, sample / n))])
    turn = F.pmod(F.xxhash64("key", "text"), F.lit(1 << 30)) / (1 << 30)
    # Repeated rows are drawn together, so they count once.
    drawn = rows.withColumn("turn", turn).where(F.col("turn") < share[F.col("lang")]).dropDuplicates()
    place = F.row_number().over(Window.partitionBy("lang").orderBy("turn", "key", "text"))
    taken = (drawn.withColumn("place", place).where(F.col("place") <= sample).select("lang", "text")
             .toPandas().sort_values(["lang", "text"]))
    if taken.empty:
        return None
    return fit(taken["text"].tolist(), taken["lang"].tolist(), frequency, int(of_lang.sum()))


def _parts(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts with about CHUNK characters together."""
    part, size = [], 0
    for t in texts:
        if part and size + len(t) > CHUNK:
            yield part
            part, size = [], 0
        part.append(t)
        size += len(t)
    if part:
        yield part


def predicted_language(text: Column, model: LanguageModel | None) -> Column:
    """Struct of lang_pred and score (its probability) of a text.

    A null text and one without a letter are ``und`` with score 0, as is everything when there
    is no model.
    """
    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(batch: pa.Array) -> pa.Array:
        names, scores = [UNDETERMINED] * len(batch), np.zeros(len(batch))
        for a, b in slices(batch, CHUNK):
            texts = batch.slice(a, b - a).to_pylist()
            known = [i for i, t in enumerate(texts) if model and t and has_letter(t)]
            if known:
                best, p = model.predict([texts[i] for i in known])
                for i, language, score in zip(known, best, p):
                    names[a + i], scores[a + i] = model.languages[language], score
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    # Called deterministic, it would run a second time for a filter on its result.
    return predict.asNondeterministic()(text.cast("string"))


def held_out(key: Column) -> Column:
    """True for a fixed quarter of the documents, which is never learned from; a null key is in it."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(True))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learned from the documents that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predicted_language(F.col("text"), model).alias("x"))
            .select("doc_id", "held_out", "x.*"))
