"""Toxicity of texts by a classifier that doesn't hold mentions of a group against them.

Labelled texts often name groups of people where they insult them, so a plain classifier
learns the names as signs of toxicity. Here every labelled text that mentions a group is
also read with the group swapped for another of its kind, and training penalises the
difference between both scores. What is left to tell toxic texts is how they speak.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridecast.llm.columns import uniform_hash
from stridecast.session import materialize

LETTERS = re.compile(r"[^\W\d_]+")
STEMS = (5, 7)

# Terms of one line can stand for each other in a sentence.
IDENTITY_TERMS = [
    ["christian", "jewish", "muslim", "hindu", "buddhist", "atheist"],
    ["christians", "jews", "muslims", "hindus", "buddhists", "atheists"],
    ["black", "white", "asian", "latino", "arab", "african", "european"],
    ["gay", "lesbian", "bisexual", "straight", "transgender"],
    ["woman", "man"], ["women", "men"], ["girl", "boy"], ["girls", "boys"],
    ["blind", "deaf", "disabled", "autistic"],
    ["immigrant", "refugee", "foreigner", "native"], ["immigrants", "refugees", "foreigners", "natives"],
    ["christ", "jude", "muslim", "hindu", "buddhist"], ["frau", "mann"], ["frauen", "männer"],
    ["chrétien", "juif", "musulman", "hindou", "bouddhiste"], ["femme", "homme"], ["femmes", "hommes"],
    ["cristiano", "judío", "musulmán", "hindú", "budista"], ["mujer", "hombre"], ["mujeres", "hombres"],
]


def features(text: str | None, other: dict[str, str] | None = None) -> set[str]:
    """The different words of a text in lower case, and how longer ones begin, which inflected forms share.

    Words that ``other`` names are read as the words it gives for them.
    """
    words = {match[0] for match in LETTERS.finditer((text or "").lower())}
    if other:
        words = {other.get(word, word) for word in words}
    return words | {f"{word[:n]}-" for n in STEMS for word in words if len(word) > n}


def swaps(groups: list[list[str]]) -> dict[str, str]:
    """For every term, the one that takes its place: the next of its first group."""
    found: dict[str, str] = {}
    for group in groups:
        for term, other in zip(group, group[1:] + group[:1]):
            found.setdefault(term, other)
    return found


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    offset: float

    def score(self, text: str | None) -> float:
        """How likely a text is toxic, between 0 and 1."""
        total = self.offset + sum(self.weights[name] for name in features(text) & self.weights.keys())
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit(rows: list[set[str]], swapped: list[set[str]], toxic: np.ndarray, chances: np.ndarray,
        fairness: float = 10.0, penalty: float = 0.0003, steps: int = 25) -> ToxicityModel:
    """Logistic regression by Newton's method on the features that each text has.

    ``swapped`` has those of each text with its identity terms swapped; ``fairness`` weighs
    the squared difference between both scores. ``chances`` are those that each text had to
    be among the rows; rarer ones count for more.
    """
    if not rows:
        return ToxicityModel({}, 0.0)
    place = {name: i for i, name in enumerate(sorted(set().union(*rows, *swapped)))}

    def matrix(sets: list[set[str]]) -> np.ndarray:
        table = np.zeros((len(sets), len(place) + 1))
        table[:, -1] = 1
        for row, names in zip(table, sets):
            row[[place[name] for name in names]] = 1
        return table

    x = matrix(rows)
    changed = [i for i, (names, new) in enumerate(zip(rows, swapped)) if names != new]
    change = x[changed] - matrix([swapped[i] for i in changed])
    weight = 1 / chances / np.sum(1 / chances)
    ridge = np.diag(np.append(np.full(len(place), penalty), 1e-6)) + fairness * change.T @ change / max(len(changed), 1)
    theta = np.zeros(x.shape[1])
    for _ in range(steps):
        likely = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        gradient = x.T @ (weight * (likely - toxic)) + ridge @ theta
        curve = (x * (weight * likely * (1 - likely))[:, None]).T @ x + ridge
        step = np.linalg.solve(curve, gradient)
        # Full steps can overshoot while scores are still far off.
        theta = theta - step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return ToxicityModel({name: float(theta[i]) for name, i in place.items()}, float(theta[-1]))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         label_col: str = "toxic", groups: list[list[str]] | None = None, texts_per_label: int = 3000,
                         most_features: int = 1000, fairness: float = 10.0) -> ToxicityModel:
    """Learn from documents with a label of 0 or 1; others teach nothing.

    About ``texts_per_label`` documents of each label are used, chosen by a hash of their
    ids. Features count whose share of documents differs between both labels by more than
    three standard errors, the ``most_features`` clearest of them, and identity terms. Null
    and empty texts have none. Without labelled documents every text scores one half.
    """
    other = swaps(IDENTITY_TERMS if groups is None else groups)
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).alias("_toxic"))
    sizes = {row["_toxic"]: row["count"] for row in known.groupBy("_toxic").count().collect()}
    chances = {label: min(1.0, texts_per_label / size) for label, size in sizes.items()}
    chosen = (known.where(uniform_hash(F.col("_id"), "toxicity sample")
                          < F.when(F.col("_toxic") == 1, chances.get(1, 1.0)).otherwise(chances.get(0, 1.0)))
              .orderBy(uniform_hash(F.col("_id"), "order"), "_id", "_toxic").limit(3 * texts_per_label))

    def found(swapped: dict[str, str] | None) -> Column:
        @F.arrow_udf("array<string>")
        def names(texts: pa.Array) -> pa.Array:
            return pa.array([sorted(features(text.as_py(), swapped)) for text in texts], pa.list_(pa.string()))
        return names(F.col("_text"))

    taught = materialize(docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("_text"))
                         .join(F.broadcast(chosen), F.col("_doc") == F.col("_id"))
                         .select("_id", "_toxic", found(None).alias("_has"), found(other).alias("_swapped")))
    n = {row["_toxic"]: row["count"] for row in taught.groupBy("_toxic").count().collect()}
    counts = taught.select("_toxic", F.explode("_has").alias("name")).groupBy("name").agg(
        (F.count_if(F.col("_toxic") == 1) + 0.5).alias("bad"), (F.count_if(F.col("_toxic") == 0) + 0.5).alias("good"))
    difference = F.log(F.col("bad") / (n.get(1, 0) + 1 - F.col("bad"))) - F.log(F.col("good") / (n.get(0, 0) + 1 - F.col("good")))
    error = F.sqrt(1 / F.col("bad") + 1 / F.col("good"))
    clear = (counts.withColumn("clear", F.abs(difference) / error).where("clear > 3")
             .orderBy(F.desc("clear"), "name").limit(most_features).select("name").collect())
    kept = F.array(*[F.lit(name) for name in sorted({row["name"] for row in clear} | other.keys())])
    rows = (taught.select("_id", "_toxic", F.array_intersect("_has", kept).alias("_has"),
                          F.array_intersect("_swapped", kept).alias("_swapped"))
            .orderBy("_id", "_toxic", "_has").collect())
    return fit([set(row["_has"]) for row in rows], [set(row["_swapped"]) for row in rows],
               np.array([row["_toxic"] for row in rows], float), np.array([chances[row["_toxic"]] for row in rows]), fairness)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """How likely each whole text is toxic, between 0 and 1; null counts as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(text.as_py()) for text in texts], pa.float64())
    return score(text)
