"""URL filtering by host and path rules, and by a classifier for all other URLs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridecast.llm.columns import ascii_lower, uniform_hash
from stridecast.llm.linear_model import LinearModel, train

N_FEATURES = 2 ** 16
NGRAMS = (2, 3, 4, 5)
VERDICTS = ["allow", "block"]


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next slash, question mark or hash, in lower case (A-Z)."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule (``host/path``, verdict) that fits, as a struct; null if none does.

    A rule fits its host and all subdomains where the path starts with the rule's.
    The rules are a short list that a person keeps, so they are part of the plan.
    """
    def fits(rule: str) -> Column:
        name, _, start = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)

    by_length = sorted(rules, key=lambda rule: (-len(rule[0]), rule[0]))
    return F.coalesce(*[F.when(fits(rule), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
                        for rule, verdict in by_length], F.lit(None))


def url_features(host: str, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of host and path, told apart, as values of length one."""
    found = []
    for part, text in enumerate((f"^{host}$", f"^{path}$")):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        mixed = np.full(len(codes), part + 1, np.uint32)
        for n in range(1, max(NGRAMS) + 1):
            if len(codes) < n:
                break
            mixed = (mixed[:len(codes) - n + 1] + codes[n - 1:]) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
            if n in NGRAMS:
                found.append((mixed * np.uint32(0x85EBCA77)) >> np.uint32(16))
    index = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    return index.astype(np.int64), np.full(len(index), 1 / np.sqrt(max(len(index), 1)))


def train_url_model(labelled: DataFrame, most_urls: int = 4000) -> LinearModel:
    """Learn from a small table of host, path and verdict; at most ``most_urls`` distinct URLs are used.

    Without any labelled URL everything is allowed.
    """
    order = uniform_hash(F.concat_ws("/", "host", "path"), "url sample")
    rows = (labelled.select("host", "path", "verdict").distinct().orderBy(order, "host", "path", "verdict")
            .limit(most_urls).collect())
    targets = np.array([VERDICTS.index(row["verdict"]) for row in rows], int)
    return train([url_features(row["host"], row["path"]) for row in rows], targets, VERDICTS, N_FEATURES,
                 l1=0.001, l2=0.01, epochs=5)


def block_probability(model: LinearModel, host: Column, path: Column) -> Column:
    """Probability that a URL is to be blocked."""
    @F.arrow_udf("double")
    def blocked(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([float(model.probabilities(*url_features(h.as_py(), p.as_py()))[1])
                         for h, p in zip(hosts, paths)], pa.float64())
    return blocked(host, path)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], model: LinearModel,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Verdict for each URL: that of the longest rule that fits, else the classifier's.

    Returns one row per input row: page_id, host, path, rule, verdict and score (the
    classifier's probability of ``block``). A null URL, or one without ``://``, has an
    empty host and path, fits no rule and is judged by the classifier. Repeated rows
    are judged alike. An empty table gives an empty result.
    """
    split = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"),
                         url_path(F.col(url_col)).alias("path"))
    found = matching_rule(F.col("host"), F.col("path"), rules)
    judged = split.withColumn("found", found).withColumn("score", block_probability(model, F.col("host"), F.col("path")))
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", F.when(F.col("score") >= 0.5, "block").otherwise("allow"))
                         .alias("verdict"), "score")


def rule_examples(pages: DataFrame, rules: list[tuple[str, str]], url_col: str = "url") -> DataFrame:
    """URLs that a rule decides, as labelled examples: host, path and verdict."""
    split = pages.select(url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    found = matching_rule(F.col("host"), F.col("path"), rules)
    return split.withColumn("verdict", found["verdict"]).where("verdict IS NOT NULL")
