"""Lines described in parts are those described at once."""

import numpy as np

from stridecast.llm import line_quality


def test_parts_make_the_whole(monkeypatch):
    texts = ["one line", "", "two\nlines two two", "\n\n", "é" * 50, "A,b 1\n" * 9]
    whole = line_quality.line_table(texts)
    monkeypatch.setattr(line_quality, "CHARS_AT_ONCE", 20)
    parts = line_quality.line_table_in_parts(texts)
    assert all(np.array_equal(getattr(whole, name), getattr(parts, name)) for name in ("features", "length", "first"))
