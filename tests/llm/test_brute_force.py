"""Line labels and source targets against plain recomputation."""

from itertools import product

import numpy as np
import pytest

from stridecast.llm.line_quality import LineModel, line_table
from stridecast.llm.source_mixing import source_targets


def test_line_marginals_match_all_labellings():
    # Made-up lines, with empty and repeated ones among them.
    texts = ["one line", "A first line.\n\nbuy buy buy buy\n$$$ 100% $$$\nA last line.", "", "same\nsame\nsame"]
    lines = line_table(texts)
    random = np.random.default_rng(5)
    model = LineModel(random.normal(size=lines.features.shape[1]) / 3, random.normal(size=(2, 2)))
    found, found_pairs = model.marginals(lines)
    score, pairs = lines.features @ model.weights, np.zeros((2, 2))
    for begin, end in zip(lines.first[:-1], lines.first[1:]):
        labellings = np.array(list(product((0, 1), repeat=end - begin)))
        weight = np.exp([labels @ score[begin:end] + sum(model.pairs[a, b] for a, b in zip(labels, labels[1:]))
                         for labels in labellings])
        weight /= weight.sum()
        assert found[begin:end] == pytest.approx(weight @ labellings)
        for labels, chance in zip(labellings, weight):
            for pair in zip(labels, labels[1:]):
                pairs[pair] += chance
    assert found_pairs == pytest.approx(pairs)


def _targets(sizes, weights, most_copies):
    """Share out by weight; fix sources that reach their cap and share the rest again, until none does."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    target = {}
    while len(target) < len(names):
        free = [name for name in names if name not in target]
        level = (sum(sizes.values()) - sum(target.values())) / sum(weight[name] for name in free)
        full = [name for name in free if weight[name] * level > most_copies * sizes[name]]
        target |= {name: most_copies * sizes[name] for name in full} if full else {name: weight[name] * level for name in free}
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 1000, "b": 10, "c": 5, None: 3}, {"a": 0, "b": 7, "é": 7, "Z": 900, None: 7}, {None: 4}])
def test_source_targets_match_repeated_sharing(spark, sizes):
    totals = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {row["source"]: row["target"] for row in source_targets(totals, (1, 2, 3), 3).collect()}
    assert found == pytest.approx(_targets(sizes, (1, 2, 3), 3))
