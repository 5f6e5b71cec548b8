"""Spelling variants: words one edit apart, found by walking a trie of all words level by level.

The trie is a table of edges. A state of the walk is a pair of its nodes whose texts differ
by exactly one inserted, deleted or replaced letter; it stands for all words that begin with
them, so words with a common beginning are walked once. From one level to the next, both
nodes follow edges of the same letter. States in which both nodes end a word are neighbours.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridecast.session import materialize, state_folder

# Longer words take another exact way, so the number of levels doesn't depend on the data.
LONGEST_WALKED = 63


def words_in(text: Column) -> Column:
    """All runs of Latin letters of a text, in order; null has none."""
    return F.coalesce(F.regexp_extract_all(text, F.lit("[A-Za-zÀ-ÿ]+"), F.lit(0)), F.array().cast("array<string>"))


def trie_edges(words: DataFrame) -> DataFrame:
    """Edges of the trie of distinct words: depth, parent, letter, child, and whether either node ends a word."""
    steps = words.select("word", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("depth"))
    edges = steps.groupBy("depth", F.expr("left(word, depth - 1)").alias("parent"), F.expr("left(word, depth)").alias("child")) \
        .agg(F.max(F.length("word") == F.col("depth")).alias("child_ends"))
    ends = words.select(F.col("word").alias("parent"), F.lit(True).alias("found"))
    return edges.join(ends, "parent", "left").select(
        "depth", "parent", F.right("child", F.lit(1)).alias("letter"), "child", "child_ends",
        F.coalesce("found", F.lit(False)).alias("parent_ends"))


def _first_edits(edges: DataFrame, depth: int) -> DataFrame:
    """States whose first edit is at this depth: another letter in place of one, or one letter more."""
    here = edges.where(F.col("depth") == depth)
    other = here.select("parent", F.col("letter").alias("_letter"), F.col("child").alias("b"), F.col("child_ends").alias("b_ends"))
    replaced = (here.join(other, "parent").where("letter < _letter")
                .select(F.col("child").alias("a"), "b", F.col("child_ends").alias("a_ends"), "b_ends"))
    # Of a run of equal letters, the first is the one inserted, so every pair is found once.
    inserted = (edges.where(F.col("depth") == depth + 1).where("letter <> right(parent, 1)")
                .select(F.col("parent").alias("a"), F.col("child").alias("b"), F.col("parent_ends").alias("a_ends"),
                        F.col("child_ends").alias("b_ends")))
    return replaced.unionByName(inserted)


def _next_level(states: DataFrame, edges: DataFrame, depth: int) -> DataFrame:
    """Both nodes of every state follow edges of one letter; ``depth`` is that of the shorter one's child."""
    a = edges.where(F.col("depth") == depth).select(F.col("parent").alias("a"), "letter", F.col("child").alias("next_a"),
                                                    F.col("child_ends").alias("next_a_ends"))
    b = edges.where(F.col("depth").isin(depth, depth + 1)).select(
        F.col("parent").alias("b"), "letter", F.col("child").alias("next_b"), F.col("child_ends").alias("next_b_ends"))
    return (states.select("a", "b").join(a, "a").join(b, ["b", "letter"])
            .select(F.col("next_a").alias("a"), F.col("next_b").alias("b"), F.col("next_a_ends").alias("a_ends"),
                    F.col("next_b_ends").alias("b_ends")))


def _long_neighbours(words: DataFrame) -> DataFrame:
    """Neighbours of which at least one is longer than those walked.

    One edit leaves the first or the last 31 letters of such words equal.
    """
    long = words.where(F.length("word") >= LONGEST_WALKED)
    part = F.explode(F.array(F.concat(F.lit("<"), F.left("word", F.lit(31))), F.concat(F.lit(">"), F.right("word", F.lit(31)))))
    parts = long.select(part.alias("part"), F.col("word").alias("a"))
    pairs = parts.join(parts.withColumnRenamed("a", "b"), "part").where("a < b")
    return (pairs.where((F.greatest(F.length("a"), F.length("b")) > LONGEST_WALKED)
                        & (F.abs(F.length("a") - F.length("b")) <= 1) & (F.levenshtein("a", "b", 1) == 1))
            .select("a", "b").distinct())


def neighbours(words: DataFrame) -> DataFrame:
    """All pairs (a, b) of distinct words that are one edit apart, each once.

    Levels are tables in the shared checkpoint folder: a lost executor repeats one level
    at most. Takes as many levels as the longest word has letters, up to a fixed number.
    """
    spark = words.sparkSession
    folder = state_folder(spark, f"trie-{uuid.uuid4().hex}")
    short = words.where(F.length("word") <= LONGEST_WALKED)
    trie_edges(short).write.partitionBy("depth").parquet(f"{folder}/edges")
    longest = short.agg(F.max(F.length("word"))).first()[0]
    if not longest:
        return _long_neighbours(words)
    edges = spark.read.schema("parent string, letter string, child string, child_ends boolean, parent_ends boolean, depth int") \
        .parquet(f"{folder}/edges")
    for depth in range(longest + 1):
        states = _first_edits(edges, depth)
        if depth:
            states = states.unionByName(_next_level(spark.read.parquet(f"{folder}/states/depth={depth - 1}"), edges, depth))
        states.write.parquet(f"{folder}/states/depth={depth}")
    found = spark.read.parquet(f"{folder}/states").where("a_ends AND b_ends").select("a", "b")
    return found.unionByName(_long_neighbours(words))


def spelling_groups(occurrences: DataFrame, word_col: str = "word", least_letters: int = 6, least_count: int = 5,
                    ratio: int = 5) -> DataFrame:
    """Group rare spellings under the common word that they are one edit away from.

    Takes one row per occurrence. Words with fewer than ``least_letters`` letters or
    ``least_count`` occurrences are left out, null too. A word's form is its most frequent
    neighbour (of several, the first in code-point order) if that is at least ``ratio``
    times as frequent. Forms can have forms; the last one is the root.

    Returns one row per word: word, form, root, n, n_near and form_n. An empty table gives
    no rows; other columns are not read.
    """
    words = materialize(occurrences.select(F.col(word_col).alias("word")).where(F.length("word") >= least_letters)
                        .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count))
    pairs = neighbours(words.select("word"))
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near")) \
        .unionByName(pairs.select(F.col("b").alias("word"), F.col("a").alias("near")))
    best = both.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    judged = materialize(words.join(best, "word", "left").withColumn("form_n", -F.col("best.less")).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("form_n") >= ratio * F.col("n"), F.struct(F.col("best.near").alias("form"), "form_n")).alias("found")))
    roots = _roots(judged.where("found IS NOT NULL").select("word", F.col("found.form").alias("root")))
    return judged.join(roots, "word", "left").select(
        "word", F.col("found.form").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near",
        F.col("found.form_n").alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one. Every round doubles the steps taken."""
    forms = materialize(forms)
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = materialize(forms.join(onward, "root", "left"))
        if moved.where("further IS NOT NULL").isEmpty():
            return forms
        forms = moved.select("word", F.coalesce("further", "root").alias("root"))
