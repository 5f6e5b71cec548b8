"""Language identification from character n-grams.

Features are TF-IDF weights of hashed character n-grams; the classifier is a sparse
multinomial logistic regression with calibrated probabilities. Document frequencies
come from every labelled text, the weights from a bounded sample of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridecast.llm.columns import uniform_hash
from stridecast.llm.linear_model import LinearModel, calibrate, train

N_FEATURES = 2 ** 15
LONGEST_NGRAM = 3
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point the code itself if it is a letter, else a space."""
    return np.array([i if chr(i).isalpha() else 32 for i in range(0x110000)], np.uint32)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of a text's letters and how often each occurs; none without letters."""
    codes = _letters()[np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
    letter = codes != 32
    if not letter.any():
        return np.zeros(0, np.int64), np.zeros(0)
    # One space stands for any run of other characters.
    codes = codes[letter | np.concatenate([[True], letter[:-1]])]
    counts = np.zeros(N_FEATURES, np.int64)
    mixed = np.zeros(len(codes), np.uint32)
    for n in range(1, LONGEST_NGRAM + 1):
        if len(codes) < n:
            break
        mixed = (mixed[:len(codes) - n + 1] + codes[n - 1:] + np.uint32(n)) * np.uint32(0x9E3779B1)
        counts += np.bincount(mixed >> np.uint32(32 - 15), minlength=N_FEATURES)
    index = np.flatnonzero(counts)
    return index, counts[index].astype(float)


def weighted(index: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """TF-IDF values of length one."""
    value = (1 + np.log(counts)) * rarity[index]
    return index, value / max(np.sqrt(value @ value), 1e-12)


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each feature occurs, and the number of texts with letters.

    Each task sums its own texts, so only one number per feature leaves it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(N_FEATURES + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                index, _ = ngram_counts(text.as_py())
                seen[index] += 1
                seen[N_FEATURES] += len(index) > 0
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["feature", "texts"])

    found = texts.mapInArrow(count, "feature long, texts long").groupBy("feature").agg(F.sum("texts")).collect()
    seen = np.zeros(N_FEATURES + 1)
    for feature, n in found:
        seen[feature] = n
    return seen[:N_FEATURES], int(seen[N_FEATURES])


class LanguageModel:
    """A trained classifier and the rarity of its features."""

    def __init__(self, model: LinearModel, rarity: np.ndarray):
        self.model, self.rarity = model, rarity

    def predict(self, text: Column) -> Column:
        """Struct of lang and score (its probability); ``und`` and 0 without any letter."""
        model, rarity = self.model, self.rarity

        @F.arrow_udf("struct<lang: string, score: double>")
        def languages(texts: pa.Array) -> pa.Array:
            langs, scores = [], []
            for text in texts:
                index, counts = ngram_counts(text.as_py())
                if len(index) and model.labels:
                    likely = model.probabilities(*weighted(index, counts, rarity))
                    langs.append(model.labels[int(likely.argmax())])
                    scores.append(float(likely.max()))
                else:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
            return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                              ["lang", "score"])
        return languages(text)


def train_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                         texts_per_lang: int = 600) -> LanguageModel:
    """Learn from rows with a known language.

    About ``texts_per_lang`` texts of each language, chosen by a hash of their ids,
    fit the weights; a fifth of them sets the temperature. Rows with a null language
    teach nothing. Without any labelled text every prediction is ``und``.
    """
    rows = labelled.where(F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    seen, total = document_frequencies(rows.select("text"))
    rarity = np.log((1 + total) / (1 + seen)) + 1
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel(LinearModel([], np.zeros((N_FEATURES, 0))), rarity)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts_per_lang / n))])
    sample = (rows.withColumn("draw", uniform_hash(F.col("id"), "language sample"))
              .where(F.col("draw") < share[F.col("lang")]).orderBy(uniform_hash(F.col("id"), "order"), "id", "text")
              .limit(2 * texts_per_lang * len(sizes)).select("lang", "text").collect())
    labels = sorted(sizes)
    features = [ngram_counts(row["text"]) for row in sample]
    kept = [i for i, (index, _) in enumerate(features) if len(index)]
    values = [weighted(*features[i], rarity) for i in kept]
    targets = np.array([labels.index(sample[i]["lang"]) for i in kept], int)
    aside = np.arange(len(kept)) % 5 == 4
    model = train([v for v, a in zip(values, aside) if not a], targets[~aside], labels, N_FEATURES)
    return LanguageModel(calibrate(model, [v for v, a in zip(values, aside) if a], targets[aside]), rarity)
