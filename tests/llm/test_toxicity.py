"""Toxicity scores. All sentences, their groups and their insults are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stridecast.llm import toxicity
from stridecast.llm.columns import hash_remainder
from stridecast.llm.toxicity import toxicity_score, train_toxicity_model

GROUPS = [["marsian", "venusian", "plutonian"]]
KIND = ["{} neighbours bake bread", "my {} friend sings", "the {} choir met again", "bread and songs for {} guests"]
RUDE = ["you {} blorg", "every {} is a zonk", "zonk off {} blorg", "what a blorg that {} zonk is"]


@pytest.fixture(scope="module")
def sentences(spark):
    """One group is mostly named in rude sentences, another in kind ones."""
    rows = [(RUDE[i % 4].format("marsian"), 1) for i in range(40)] + [(KIND[i % 4].format("venusian"), 0) for i in range(40)] \
        + [(RUDE[i % 4].format("venusian"), 1) for i in range(4)] + [(KIND[i % 4].format("marsian"), 0) for i in range(4)]
    docs = spark.createDataFrame([(i, text, "x") for i, (text, _) in enumerate(rows)], "doc_id long, text string, name string")
    return docs, spark.createDataFrame([(i, label) for i, (_, label) in enumerate(rows)], "doc_id long, toxic int")


def test_swapped_groups_lower_the_score_of_neutral_mentions(sentences):
    plain = train_toxicity_model(*sentences, groups=GROUPS, fairness=0.0)
    fair = train_toxicity_model(*sentences, groups=GROUPS, fairness=100.0)
    neutral = "a marsian teacher reads"
    assert fair.score(neutral) < plain.score(neutral)
    assert abs(fair.score(neutral) - fair.score("a venusian teacher reads")) < 0.02
    assert fair.score("such a zonk, this blorg") > 0.5 > fair.score("bread and songs")


def test_odd_texts_have_scores(spark, sentences):
    model = train_toxicity_model(*sentences, groups=GROUPS)
    odd = spark.createDataFrame([(None,), ("",), ("\n\t 123",), ("bread " * 200_000,), ("blorg",)], "text string")
    scores = [r.s for r in odd.select(toxicity_score(model, F.col("text")).alias("s")).collect()]
    assert scores[0] == scores[1] == scores[2] and all(0 <= s <= 1 for s in scores)
    untaught = train_toxicity_model(sentences[0].limit(0), sentences[1], groups=GROUPS)
    assert untaught.score("anything") == 0.5
    assert toxicity.features("Réunion réunions") >= {"réunion", "réunions", "réuni-"}


def test_held_out_documents(spark, sf001):
    docs, labels = spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet")
    held_out = hash_remainder(F.col("doc_id"), 5) == 0
    model = train_toxicity_model(docs, labels.where(~held_out))
    rows = docs.join(labels.where(held_out), "doc_id").select("toxic", toxicity_score(model, F.col("text")).alias("score")).toPandas()
    found = rows.score >= 0.5
    assert found[rows.toxic == 0].mean() < 0.02 and found[rows.toxic == 1].mean() >= 0.6
    assert np.mean(found == rows.toxic) > 0.95
