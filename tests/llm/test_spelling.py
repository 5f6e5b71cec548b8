"""Spelling variants against a comparison of all words. The words are made up."""

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from stridecast.llm.spelling import neighbours, spelling_groups, words_in


def one_edit_apart(a, b):
    short, long = sorted((a, b), key=len)
    if a == b or len(long) - len(short) > 1:
        return False
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def made_up_words():
    rng = np.random.default_rng(5)
    words = {"".join(rng.choice(list("abé"), n)) for n in rng.integers(1, 7, 400)}
    stem = "".join(rng.choice(list("abcdefgh"), 90))
    # Around the length where words take another way, with edits near both ends and in the middle.
    return sorted(words | {stem[:n] for n in range(60, 68)} | {stem, stem[:-1], stem[1:], stem[:40] + "x" + stem[40:],
                           stem[:30] + "x" + stem[31:], "q" + stem[:62], "q" + stem[:63], stem[1:64]})


def test_neighbours_are_all_pairs_one_edit_apart(spark):
    words = made_up_words()
    expected = {(a, b) for a in words for b in words if a < b and one_edit_apart(a, b)}
    pairs = [tuple(sorted((r.a, r.b))) for r in neighbours(spark.createDataFrame([(w,) for w in words], "word string")).collect()]
    assert len(pairs) == len(set(pairs)) and set(pairs) == expected


def test_forms_and_roots(spark):
    counts = Counter({"colour": 700, "color": 100, "colr": 20, "colt": 4, "bolt": 4, "rare": 1, None: 9, "": 9})
    rows = [(word, "x") for word, n in counts.items() for _ in range(n)]
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_groups(
        spark.createDataFrame(rows, "word string, root string"), least_letters=4, least_count=4).collect()}
    assert found == {"colour": (None, "colour", 700, 1, None), "color": ("colour", "colour", 100, 2 - 1 + 1, 700),
                     "colr": ("color", "colour", 20, 2, 100), "colt": ("colr", "colour", 4, 2, 20),
                     "bolt": (None, "bolt", 4, 1, None)}
    assert spelling_groups(spark.createDataFrame([], "word string")).isEmpty()


def test_words_of_texts(spark):
    texts = spark.createDataFrame([("Über-mut, naïve2go", "x"), (None, None), ("", "")], "text string, word string")
    assert [r.w for r in texts.select(words_in(F.col("text")).alias("w")).collect()] == [["Über", "mut", "naïve", "go"], [], []]


def test_groups_of_real_size(spark, sf0001):
    """Every word's neighbours over a table of documents, by deleting each letter in turn."""
    words = spark.read.parquet(f"{sf0001}/documents.parquet").select(F.explode(words_in(F.lower("text"))).alias("word"))
    rows = spelling_groups(words, least_count=3).collect()
    known, near = {r.word for r in rows}, defaultdict(set)
    gaps = defaultdict(set)
    for word in known:
        for i in range(len(word)):
            gaps[word[:i], word[i + 1:]].add(word)
            if (less := word[:i] + word[i + 1:]) in known:
                near[word].add(less)
                near[less].add(word)
    for alike in gaps.values():
        for word in alike:
            near[word] |= alike - {word}
    assert {r.word: r.n_near for r in rows} == {word: len(near[word]) for word in known} and len(known) > 100
