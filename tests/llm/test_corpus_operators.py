"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, personal data and URLs here are made up for the tests.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stridecast.llm import chunk_dedup, passage_dedup, simhash
from stridecast.llm.bpe import Codec, WordTable, encode_texts
from stridecast.llm.chunk_dedup import exact_duplicates
from stridecast.llm.components import connected_components
from stridecast.llm.language_id import train_language_model
from stridecast.llm.line_quality import quality_score, train_quality_model
from stridecast.llm.passage_dedup import remove_repeated_passages
from stridecast.llm.pii import replace_personal_data
from stridecast.llm.projection_dedup import near_duplicate_vectors
from stridecast.llm.simhash import near_duplicates
from stridecast.llm.source_mixing import mix_sources, take_copies
from stridecast.llm.suffix_array import common_prefixes, suffix_array
from stridecast.llm.url_filter import judge_urls, rule_examples, train_url_model

RNG = np.random.default_rng(7)
WORDS = ["".join(RNG.choice(list("abcdeé"), 5)) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(RNG.choice(WORDS, n))


LONG = prose(9000)
ODD_TEXTS = [None, "", " \n\t", "one", LONG, LONG.upper().replace("É", "é"), LONG, "aa " * 200, prose(60), prose(60)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd documents, with columns whose names the operators use themselves."""
    rows = [(i, text, "x" if i % 2 else None, i, "k") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, bits string")


def test_exact_duplicates_match_grouping_by_text(docs):
    groups = {}
    for i, text in enumerate(ODD_TEXTS):
        groups.setdefault((text or "").encode().lower(), []).append(i)
    expected = {i: (max(group), len(group)) for group in groups.values() for i in group}
    # Four-bit hashes collide everywhere, which verification has to notice.
    for bits in (64, 4):
        found = {r.doc_id: (r.keep_id, r.group_size) for r in exact_duplicates(docs, hash_bits=bits).collect()}
        assert found == expected
    assert exact_duplicates(docs.limit(0)).isEmpty()
    assert chunk_dedup.cut_points(b"ab" * 20000)[-1] == 40000


def test_fingerprints_and_groups_match_brute_force(docs):
    def expected(text):
        words = [w for w in re.split(rb"[\x20\x09-\x0D]+", (text or "").encode().lower()) if w]
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {i: int(r.fingerprint, 16) for i, r in rows.items()} == {i: expected(t) for i, t in enumerate(ODD_TEXTS)}
    assert rows[6].component_id == 4 and rows[1].component_id == rows[2].component_id == 0
    assert near_duplicates(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("distance", [2, 3])
def test_close_pairs_connect_all_and_only_close_fingerprints(spark, monkeypatch, distance):
    base = [int(x) for x in RNG.integers(0, 2 ** 62, 25)]
    values = sorted({x ^ (1 << int(a)) ^ (1 << int(b)) for x in base for a, b in RNG.integers(0, 62, (12, 2))})
    nodes = spark.createDataFrame(list(enumerate(values)), "node long, bits long")
    group = list(range(len(values)))
    for _ in values:
        group = [min(group[j] for j, y in enumerate(values) if bin(x ^ y).count("1") <= distance) for x in values]
    for most in (32, 1):
        monkeypatch.setattr(simhash, "PAIRED_BLOCK", most)
        found = {r.node: r.component for r in connected_components(simhash.close_pairs(nodes, distance)).collect()}
        assert [found.get(i, i) for i in range(len(values))] == group


def test_suffix_arrays_match_sorting():
    for size in range(60):
        text = [*RNG.integers(1, 4, size).tolist(), 0]
        order = suffix_array(np.array(text))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = common_prefixes(np.array(text), order)
        for a, b in zip(order, order[1:]):
            length = next(k for k in range(size + 1) if text[a + k] != text[b + k])
            assert shared[b] == length


@pytest.mark.parametrize("crowded", [256, 1])
def test_repeated_passages_match_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(passage_dedup, "CROWDED", crowded)
    passage, line = prose(30), prose(12)
    texts = [None, "", passage, prose(20) + passage + prose(9), passage[:99], passage[:100], "é" * 150, "ab" * 130,
             *[prose(8) + line + prose(8) for _ in range(6)], prose(5) + passage[20:140] + prose(5)]
    seen, expected = set(), []
    for text in texts:
        data = (text or "").encode()
        cut = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            cut[i:i + 100] |= data[i:i + 100] in seen
            seen.add(data[i:i + 100])
        expected.append(bytes(np.frombuffer(data, np.uint8)[~cut]))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(remove_repeated_passages(rows).collect())
    assert [bytes(r.kept) for r in found] == expected
    assert all(r.n_bytes - sum(s.end - s.start for s in r.spans) == len(r.kept) for r in found)
    assert remove_repeated_passages(rows.limit(0)).isEmpty()


def test_vector_links_match_brute_force(spark):
    base = RNG.standard_normal((6, 16))
    vectors = [(b + RNG.standard_normal(16) * 0.15).tolist() for b in base for _ in range(12)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(100, vectors[0], 0), (101, None, 0), (102, [0.0] * 16, 0),
                                                             (103, [float("nan")] * 16, 0), (104, vectors[0], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    good = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i < 101}
    for i, (v, label) in good.items():
        links = [j for j, (w, other) in good.items() if j != i and other == label and v @ w >= 0.93]
        assert found[i].n_links == len(links)
        assert all(found[j].component_id == found[i].component_id for j in links)
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in (101, 102, 103, 104))
    assert near_duplicate_vectors(table.limit(0)).isEmpty()


def test_tokens_match_the_tokenizer(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, codec = Tokenizer.from_file(path), Codec(spark, path)
    extra = spark.createDataFrame([(50, "It's <|endoftext|> 12 x İ́ ﬁ   …"), (51, " ")], "doc_id long, text string")
    encoded = docs.select("doc_id", "text").union(extra).withColumn("ids", codec.encode(F.col("text")))
    for row in encoded.withColumn("decoded", codec.decode(F.col("ids"))).collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_words_are_encoded_many_at_a_time():
    """A call per word costs more than the word's own encoding; words with the separating character stay whole."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    calls = []

    class Counted:
        def encode(self, *args, **options):
            return tokenizer.encode(*args, **options)

        def encode_batch_fast(self, texts, **options):
            calls.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)
    # Made-up words, some with control characters, marks that combine, or special tokens.
    plain = [f"w{i}'s-Größe{i}" for i in range(5000)] + ["\u0301e", "a<|endoftext|>b", "…", "\u200b"]
    for words, most in ((plain, 100), (["a\x01b", "\x01", "c"], 10)):
        calls.clear()
        got = encode_texts(WordTable(Counted()), [" ".join(words), "", words[0]]).to_pylist()
        assert got == [tokenizer.encode(text, add_special_tokens=False).ids for text in (" ".join(words), "", words[0])]
        assert len(calls) <= most


def test_mix_meets_its_targets(spark, docs):
    rows = [(i, prose(int(n)), s) for i, (n, s) in enumerate(zip(RNG.integers(1, 60, 600), RNG.choice(["a", "b", "c"], 600)))]
    table = spark.createDataFrame(rows + [(900, "x y", None), (901, None, "a")], "doc_id long, text string, source string")
    mixed = mix_sources(table)
    taken = mixed.groupBy("target").agg(F.sum("taken").alias("taken"), F.first("source_size").alias("size")).collect()
    assert sum(r.target for r in taken) == pytest.approx(sum(r["size"] for r in taken))
    assert all(abs(r.taken - r.target) <= 5 for r in taken)
    assert mixed.where("taken > 3 * size OR copies > 3").isEmpty()
    assert take_copies(table, mixed).count() == mixed.agg(F.sum("copies")).first()[0]
    assert sorted(mixed.collect()) == sorted(mix_sources(table.repartition(7)).collect())
    assert mix_sources(docs).count() == len(ODD_TEXTS) and mix_sources(docs.limit(0)).isEmpty()


def test_personal_data_gets_consistent_distinct_surrogates(spark, docs):
    texts = ["Mr. Karl Weber, karl.weber@corp.example.com or +1 (212) 555-0187.", "Call 212-555-0187 or KARL.WEBER@corp.example.com!",
             "Frau Анна Петрова 10.20.30.40 4111 1111 1111 1111 4111111111111111", 'password = "hunter2hunter2"', "version 2.0.", None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = {r.doc_id: r.text for r in replace_personal_data(table, "key").collect()}
    assert [new[i] for i in (4, 5, 6)] == texts[4:]
    assert not re.search(r"Weber|555-0187|10\.20\.30\.40|4111|hunter2|Петрова|(?i:karl)", " ".join(new[i] for i in range(4)))
    assert re.fullmatch(r"Mr\. \w+ \w+, \S+@\S+\.example\.org or \+1 \(\d{3}\) \d{3}-\d{4}\.", new[0])
    digits = [re.sub(r"\D", "", re.search(r"\(?\d{3}\)?[ -]\d{3}-\d{4}", new[i]).group()) for i in (0, 1)]
    assert digits[0] == digits[1]
    assert re.search(r"\S+@\S+\.org", new[0]).group() == re.search(r"\S+@\S+\.org", new[1]).group()
    assert re.match(r"Frau [А-Яа-я]+ [А-Яа-я]+ ", new[2])
    card = re.findall(r"\d{4}(?: ?\d{4}){3}", new[2])
    assert card[0].replace(" ", "") == card[1]
    many = spark.createDataFrame([(i, f"10.0.{i // 250}.{i % 250}") for i in range(3000)], "doc_id long, text string")
    assert replace_personal_data(many, "key").select("text").distinct().count() == 3000
    assert replace_personal_data(docs, "key").count() == len(ODD_TEXTS)


def test_blank_form_fields_stay_as_they_are(spark):
    # Made-up form fields; the last ones have a single digit to draw anew.
    blank = ["Password: ________", "token = --------", "secret=/+/+/+/+/+"]
    short = [f"token: _______{i}" for i in range(10)]
    table = spark.createDataFrame(list(enumerate(blank + short)), "doc_id long, text string")
    new = {r.doc_id: r.text for r in replace_personal_data(table, "key").collect()}
    assert [new[i] for i in range(3)] == blank
    assert len({new[i] for i in range(3, 13)} - set(short)) == 10


# Made-up phone numbers, names and secrets, each with what must not remain of it.
FORMS = [
    ("Call +15551234567 now", "5551234567"), ("Call 1-800-555-0199.", "800-555-0199"), ("Tel. +49 30 1234567", "30 1234567"),
    ("Tél. 01 23 45 67 89", "23 45 67 89"), ("(030) 1234567", "1234567"), ("5551234567", "5551234567"),
    ("+44 (0)20 7946 0958", "7946"), ("8 (495) 123-45-67", "123-45"),
    ("Frau Anna Maria Schmidt kam", "Anna|Maria|Schmidt"), ("Mr. John F. Kennedy's car", "John|F\\.|Kennedy"),
    ("Herr Ludwig van Beethoven", "Ludwig|Beethoven"),
    ("password: hunter2", "hunter2"), ("pwd=p@ss!w0rd, then", "p@ss|w0rd"), ('"password": "blue horse 7"', "blue|horse"),
    ("Password: пароль1", "пароль"),
]


def test_personal_data_is_found_in_every_usual_form(spark):
    plain = ["On 01.02.2024 12:30 or 2024-01-02", "1700000000 of 12 345 678", "Order 12345-678"]
    table = spark.createDataFrame(list(enumerate([text for text, _ in FORMS] + plain)), "doc_id long, text string")
    new = {r.doc_id: r.text for r in replace_personal_data(table, "key").collect()}
    assert [(text, new[i]) for i, (text, gone) in enumerate(FORMS) if re.search(gone, new[i])] == []
    assert [new[len(FORMS) + i] for i in range(len(plain))] == plain
    # One number written for callers from abroad and from within the country.
    assert re.sub(r"\D", "", new[2])[2:] == re.sub(r"\D", "", new[4])[1:]


def test_short_forms_of_a_name_follow_the_full_one(spark):
    # Made-up letters about made-up people.
    texts = ["Mr. Karl Weber came. Mr. Weber's car. Later Weber left, K. Weber and Karl too; WEBER! Webern stays.",
             "Frau Anna-Maria Weber; Anna stays, Anna-Maria goes.", "Weber grills need no title.", "Mr. B. and Mrs. Karl B. met."]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = {r.doc_id: r.text for r in replace_personal_data(table, "key").collect()}
    given, surname = re.match(r"Mr\. (\w+) (\w+) came", new[0]).groups()
    assert new[0] == (f"Mr. {given} {surname} came. Mr. {surname}'s car. Later {surname} left, {given[0]}. {surname} and "
                      f"{given} too; {surname.upper()}! Webern stays.")
    assert {given, surname}.isdisjoint({"Karl", "Weber"}) and given[0] != "K"
    other = re.fullmatch(r"Frau (\w+) (\w+); Anna stays, (\w+) goes\.", new[1]).groups()
    assert other[1] == surname and other[0] == other[2] != given
    assert new[2] == texts[2] and not re.search(r"B\.|Karl", new[3])


def test_urls_follow_the_longest_rule_else_the_classifier(spark):
    rules = [("com/", "allow"), ("bad.com/x/", "block"), ("net/es/", "block")]
    urls = ["https://BAD.com/x/1?q", "http://www.bad.com/y", "ftp://a.net/es/", None, "no scheme", "http://a.com", "http://xcom/", "http://b.org/es/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in judge_urls(pages, rules, train_url_model(rule_examples(pages, rules))).collect()}
    assert [found[i].rule for i in range(8)] == ["bad.com/x/", "com/", "net/es/", None, None, None, None, None]
    assert (found[0].host, found[0].path, found[0].verdict) == ("bad.com", "/x/1", "block")
    assert (found[3].host, found[4].path, found[5].path) == ("", "", "")
    assert {r.verdict for r in found.values()} <= {"allow", "block"}


def test_languages_and_quality_hold_out(spark, docs):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    table, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    model = train_language_model(table.where("doc_id % 4 <> 0"))
    right = table.where("doc_id % 4 = 0").select((model.predict(F.col("text"))["lang"] == F.col("lang")).cast("int").alias("r"))
    assert right.agg(F.avg("r")).first()[0] > 0.97
    odd = docs.select("doc_id", model.predict(F.col("text")).alias("p")).collect()
    assert [r.p.lang for r in odd[:3]] == ["und"] * 3 and all(0 <= r.p.score <= 1 for r in odd)
    quality = train_quality_model(table, labels.where("doc_id % 3 <> 0"))
    scored = table.join(labels.where("doc_id % 3 = 0"), "doc_id").select(
        ((quality_score(quality, F.col("text")) >= 0.5).cast("int") == F.col("quality")).cast("int").alias("r"))
    assert scored.agg(F.avg("r")).first()[0] > 0.95
    assert all(0 <= r.q <= 1 for r in docs.select(quality_score(quality, F.col("text")).alias("q")).collect())
    assert train_language_model(table.limit(0)).model.labels == []
