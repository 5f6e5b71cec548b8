"""Columns and digests of the corpus jobs over small tables."""

import hashlib
import os
import zlib

from tokenizers import Tokenizer

import corpus_pipeline
from stridecast.llm import queries


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_digests_match_the_tokenizer(spark, odd):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = []
    for row in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        expected.append((row.doc_id, len(ids), sha256(" ".join(map(str, ids))),
                         sha256(tokenizer.decode(ids, skip_special_tokens=False))))
    found = [tuple(row) for row in queries.bpe_round_trip(spark, odd).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_scores_cover_every_document_and_hold_out_their_fold(spark, sf0001):
    ids = [row.doc_id for row in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id").collect()]
    for job, folds, held in ((queries.document_quality, 3, 1), (queries.document_languages, 4, 2)):
        rows = job(spark, sf0001).collect()
        assert sorted(row.doc_id for row in rows) == sorted(ids)
        assert all(row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == held) for row in rows)
        assert all(0 <= row.score <= 1 for row in rows)


def test_pipeline_keeps_one_of_equal_documents_and_tokenizes_it(spark, sf0001):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = corpus_pipeline.run(spark, sf0001).collect()
    kept = {row.doc_id for row in rows}
    assert kept and len({texts[i].encode().lower() for i in kept}) == len(kept)
    for row in rows:
        assert row.ids == tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(row.ids)
        assert row.decoded_sha256 == sha256(tokenizer.decode(row.ids, skip_special_tokens=False))
