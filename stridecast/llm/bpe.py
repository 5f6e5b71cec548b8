"""Encoding and decoding with a public byte-pair tokenizer.

The tokenizer never merges across white space, so a text's ids are those of its
words in order. Each task keeps a table of distinct words: a word is encoded when
it first appears, and ids are joined back to all its positions. Decoding looks up
the piece of every id in the vocabulary.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stridecast.llm.columns import text_slices

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_AT_ONCE = 1000
# Words a task's table holds before it starts anew, which bounds its memory.
MOST_WORDS = 200_000
# New words are encoded so many at once, in lines where a control character that texts hardly have follows each.
WORDS_AT_ONCE = 10_000
WORDS_IN_LINE = 100
MARK = "\x01"


class WordTable:
    """Ids of every distinct word that a task has met."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.mark = tokenizer.encode(MARK, add_special_tokens=False).ids
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.ids, self.ends = array("i"), array("q", [0])

    def find(self, words: list[str]) -> np.ndarray:
        """Row of each word; new ones are encoded and added."""
        if len(self.rows) > MOST_WORDS:
            self.clear()
        new = [word for word in words if word not in self.rows]
        for lot in (new[at:at + WORDS_AT_ONCE] for at in range(0, len(new), WORDS_AT_ONCE)):
            ids, ends = self._encode_lines(lot) or self._ids(lot)
            self.rows.update(zip(lot, range(len(self.rows), len(self.rows) + len(lot))))
            self.ends.frombytes((ends + len(self.ids)).astype(np.int64).tobytes())
            self.ids.frombytes(ids.tobytes())
        return np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))

    def _encode_lines(self, words: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of words and where those of each end, encoded many to a line, which costs less than one by one.

        A mark follows every word. None if the marks can't be told from the words.
        """
        lines = [f" {MARK} ".join([*words[at:at + WORDS_IN_LINE], ""]) for at in range(0, len(words), WORDS_IN_LINE)]
        ids = self._ids(lines)[0]
        marks = np.flatnonzero(ids == self.mark[0]) if len(self.mark) == 1 else []
        if len(marks) != len(words) or any(MARK in word for word in words):
            return None
        return np.delete(ids, marks), marks - np.arange(len(marks))

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where those of each end."""
        found = [encoding.ids for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.int32), np.cumsum([len(ids) for ids in found])


class Codec:
    """Columns of ids and of decoded texts for one tokenizer file.

    The file is sent to every executor with the job, so only the process that builds
    the job needs to read its path. Creating a codec lowers the session's Arrow batch size
    to ``TEXTS_AT_ONCE`` rows.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        spark.sparkContext.addFile(tokenizer_file)
        # A batch of texts, their ids and pieces is in a task's memory at once.
        if int(spark.conf.get(BATCH_ROWS)) > TEXTS_AT_ONCE:
            spark.conf.set(BATCH_ROWS, str(TEXTS_AT_ONCE))
        self.name = tokenizer_file.rstrip("/").rsplit("/", 1)[-1]
        self.pieces = F.from_json(F.lit(json.dumps(vocabulary(Tokenizer.from_file(tokenizer_file)))), "array<string>")

    def encode(self, text: Column) -> Column:
        """Ids of each text without added special tokens; a null or blank text has none.

        Special tokens that stand in a text are encoded as such.
        """
        name = self.name

        @F.arrow_udf("array<int>")
        def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # The table ends with its task, so it takes no memory from what the process does next.
            table = WordTable(load_tokenizer(name))
            for texts in batches:
                parts = [encode_texts(table, part) for part in text_slices([text.as_py() or "" for text in texts], 500_000)]
                yield pa.concat_arrays([*parts, pa.array([], pa.list_(pa.int32()))])
        # Otherwise Spark encodes anew for every later column that is made from the ids.
        return ids.asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """Pieces of the ids joined as the tokenizer's own decoder does, special tokens kept.

        The vocabulary is a constant of the plan, so decoding needs no Python process beside the encoding one.
        """
        return F.array_join(F.transform(ids, lambda i: F.get(self.pieces, i)), " ")


def load_tokenizer(name: str) -> Tokenizer:
    """The tokenizer of a file that was sent to the executors."""
    # Tasks already share out the cores; threads of the tokenizer's own would only take memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(SparkFiles.get(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def vocabulary(tokenizer: Tokenizer) -> list[str]:
    """The piece of every id."""
    if tokenizer.decoder is not None:
        raise ValueError("the tokenizer has a decoder of its own; only plain pieces are joined here")
    return [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size(with_added_tokens=True))]


def encode_texts(table: WordTable, texts: list[str]) -> pa.Array:
    """Look up each distinct word once and put its ids at every place it stands."""
    words = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
    distinct = words.flatten().dictionary_encode()
    rows = table.find(distinct.dictionary.to_numpy(zero_copy_only=False).tolist())[distinct.indices.to_numpy(zero_copy_only=False)]
    ids, bounds = np.array(table.ids, np.int32), np.array(table.ends, np.int64)
    length = bounds[rows + 1] - bounds[rows]
    ends = np.concatenate([[0], np.cumsum(length)])
    # Position k of the output reads the id at (start of its word) + (k - where the word begins).
    source = np.arange(ends[-1]) + np.repeat(bounds[rows] - ends[:-1], length)
    offsets = words.offsets.to_numpy()
    return pa.ListArray.from_arrays(pa.array(ends[offsets - offsets[0]], pa.int32()), pa.array(ids[source]))
