"""Corpus operations against direct computations over small rows."""

import collections
import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trendterms.llm import (decontamination, licenses, near_duplicates, packing, quality, spot_signatures,
                            token_counts, toxicity, url_filters)
from trendterms.llm.components import component_of
from trendterms.llm.cutting_stock import filling_patterns

RANDOM = np.random.default_rng(5)
VOCABULARY = ["w" + str(i) for i in range(3000)]


def prose(n):
    """Made-up words in random order."""
    return " ".join(RANDOM.choice(VOCABULARY, n))


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.fixture(scope="module")
def texts():
    base, passage, long = prose(120), prose(60), prose(30_000)
    changed = base.split()
    changed[50] = "other"
    return [None, "", "  ", "One", "one!", base, base, " ".join(changed), prose(80) + " " + passage + " " + prose(70),
            prose(40) + " " + passage + "\n" + prose(90), "the the " * 200, "the the " * 199, long, "é è " + prose(20)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", 1, 2) for i, t in enumerate(texts)] + [(None, prose(60), None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, band string, id long, leader int").repartition(3).cache()


def empty(docs):
    return docs.where("false")


def test_near_duplicates_equal_all_pairs(docs, texts):
    def bag(text):
        w = words(text)
        return collections.Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else collections.Counter()

    bags, expected = [bag(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            both = sum((a & b).values())
            if both and both / (sum(a.values()) + sum(b.values()) - both) >= 0.8:
                expected[i] = min(expected[i], expected[j])
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(expected))
    assert near_duplicates.near_duplicate_groups(empty(docs)).count() == 0


def test_near_duplicates_of_texts_that_resemble_a_common_original(spark):
    # made-up texts: one with a single word changed, in eight ways, and each of these with a new ending
    original = [f"word{i}" for i in range(200)]
    variants = [original[:k] + [f"other{k}"] + original[k + 1:] for k in range(10, 170, 20)]
    endings = [v[:-21] + [f"end{k}x{i}" for i in range(21)] for k, v in enumerate(variants)]
    rows = [(i, " ".join(t)) for i, t in enumerate([original, *variants, *endings])]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: 0 for i in range(17)}


def test_signatures_estimate_weighted_similarity():
    code = RANDOM.integers(0, 1 << 40, 300).astype(np.uint64)
    one, other = RANDOM.integers(1, 7, (2, 300))
    signature = near_duplicates.bag_signatures(np.repeat([0, 1], 300), np.tile(code, 2), np.concatenate((one, other)), 2, 4096)
    assert abs((signature[0] == signature[1]).mean() - np.minimum(one, other).sum() / np.maximum(one, other).sum()) < 0.04


def test_components(spark):
    links = spark.createDataFrame([(1, 2), (3, 2), (3, 4), (9, 8), (7, 7)], "a long, b long")
    assert {tuple(r) for r in component_of(links).collect()} == {(1, 1), (2, 1), (3, 1), (4, 1), (8, 8), (9, 8)}


def test_contamination_equals_window_search(docs, texts, spark):
    w = words(texts[5])
    items = [(1, " ".join(w[20:45])), (2, "ONE"), (10, " ".join(w[40:50])), (3, None), (4, "?!"), (5, prose(30)), (2, "ONE")]
    hits = {r.doc_id: r for r in decontamination.contamination_report(
        docs, spark.createDataFrame(items, "item_id long, text string")).where("doc_id is not null").collect()}
    for i, text in enumerate(texts):
        own, hit, names = words(text), set(), set()
        for name, item in items:
            parts = words(item)
            n = min(10, len(parts))
            windows = {tuple(parts[a:a + n]) for a in range(len(parts) - n + 1)} if n else set()
            for a in range(len(own) - n + 1):
                if tuple(own[a:a + n]) in windows:
                    hit.update(range(a, a + n))
                    names.add(str(name))
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert tuple(hits[i]) == (i, len(own), len(hit), len(names), digest, bool(hit))


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


ODD = ["a  b\n\n c\t\td  ", "aaaaaaaaaaa", "x<|endoftext|>y  <|endoftext|> z", "it's 12.5 あい \x1c!\x1d e\u0301 \U0001f600", " lead", "\n"]


def test_token_counts_and_ids_equal_the_library(docs, texts, tokenizer, spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    every = texts + ODD
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in every]
    assert token_counts.TokenCounter(path).count(every) == [len(ids) for ids in expected]
    assert [np.frombuffer(b, "<u4").tolist() for b in packing.encode_texts(every, path)] == expected


def test_packing_places_every_token_once(docs, texts, tokenizer):
    rows = packing.pack(docs).collect()
    tokens, sequences = collections.Counter(), collections.defaultdict(list)
    for r in rows:
        tokens[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        assert tokens[i] == len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    assert packing.pack(empty(docs)).count() == 0


def test_patterns_place_all_pieces():
    lengths, counts = np.unique(RANDOM.integers(1, 1024, 3000), return_counts=True)
    patterns = filling_patterns(lengths, counts, 1024)
    placed = collections.Counter()
    for pattern, times in patterns:
        assert sum(a * n for a, n in pattern.items()) <= 1024
        placed.update({a: n * times for a, n in pattern.items()})
    assert placed == dict(zip(lengths.tolist(), counts.tolist()))
    assert sum(times for _, times in patterns) < 1.02 * (lengths @ counts) / 1024 + 1


def test_classifiers_on_held_out_documents(spark, sf01):
    for scores, label in ((toxicity.held_out_toxicity(spark, sf01), "toxic"), (quality.held_out_quality(spark, sf01), "quality")):
        judged = scores.join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").where("held_out")
        assert judged.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] > 0.85


def test_insults_of_few_texts_are_learnt():
    # made-up insults: one in most toxic texts, one in a handful only, also with another ending
    def text(*insults):
        return " ".join(RANDOM.permutation([*prose(60).split(), *insults]))

    toxic = [text("blockhead", "blockhead") for _ in range(150)] + [text("nitwit", "nitwit") for _ in range(12)]
    clean = [text() for _ in range(800)]
    model = toxicity.fit(pa.array(toxic + clean), np.repeat([1, 0], [len(toxic), len(clean)]))
    rare, common = [text("nitwit", "nitwits") for _ in range(20)], [text("blockhead", "blockheads") for _ in range(20)]
    scores = model.score(pa.array([*rare, *common, *(text() for _ in range(100)), prose(9000), "", None]))
    assert scores[:20].min() > scores[40:].max()
    assert (scores[20:40] >= 0.5).all() and (scores[40:] < 0.5).all()


def test_classifiers_without_labels(docs, spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert toxicity.toxicity_scores(docs, labels).where("score between 0 and 1").count() == docs.count()
    assert quality.quality_scores(docs, labels).where("score = 1").count() == docs.count()


def test_licenses(spark):
    rows = [(1, prose(50) + " Released under the MIT License. " + prose(9)), (2, "licensed under CC BY-NC 4.0"), (3, None), (4, ""),
            (5, "a license to " + prose(30)), (6, prose(33) + "\nLicensed under the Apache License,\nVersion 2.0")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "MIT"), (2, "CC-BY-NC-4.0"), (6, "Apache-2.0")]


def test_each_notice_is_told_from_those_like_it(spark):
    texts = [prose(40) + ". " + notice + ". " + prose(40) for _, notice in licenses.NOTICES]
    both = "This work is licensed under the GNU General Public License, version 2. " + prose(5) + \
        " This work is licensed under the GNU General Public License, version 3."
    docs = spark.createDataFrame([*enumerate([*texts, both])], "doc_id long, text string")
    found = sorted((r.doc_id, r.license) for r in licenses.find_licenses(docs).collect())
    n = len(texts)
    assert found == [*((i, name) for i, (name, _) in enumerate(licenses.NOTICES)), (n, "GPL-2.0"), (n, "GPL-3.0")]


def test_parts_of_a_notice_count_by_the_containment_asked_for(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g " + prose(20))], "doc_id long, text string")
    notice = [("made up", "a b c d e f g hhhhhhhh i j k")]
    assert licenses.find_licenses(docs, notice).collect() == []
    assert [round(r.containment, 3) for r in licenses.find_licenses(docs, notice, containment=0.3).collect()] == [0.429]


def test_no_documents_have_no_licenses(spark):
    assert licenses.find_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_url_rules(spark):
    urls = ["http://a.example.ORG/en/2", "x://example.org/en/17?q", "x://a.example.org/es/", "x://b.com/de/1", "x://b.com/fr", None,
            "no scheme", "x://org", "x://myorg/a", "x://h.net/a/b#c"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_filters.judge_urls(rows).collect()}
    assert [found[i].rule for i in range(10)] == ["org/", "example.org/en/1", "example.org/es/", "com/de/", None, None, None, None, None, None]
    assert [found[i].verdict for i in range(4)] == ["allow", "block", "block", "block"]
    assert (found[0].host, found[1].path, found[5].host, found[6].path, found[9].path) == ("a.example.org", "/en/17", "", "", "/a/b")


def test_fingerprints(docs):
    held = docs.where("doc_id is not null").select("doc_id", spot_signatures.sketch(spot_signatures.spots(F.col("text"))).alias("held"))
    rows = {r.doc_id: r for r in held.select("doc_id", "held", spot_signatures.fingerprint(F.col("held")).alias("mark")).collect()}
    assert rows[5].mark == rows[6].mark and rows[0].mark == rows[1].mark
    a, b = held.where("doc_id = 5").select(F.col("held").alias("a")), held.select("doc_id", F.col("held").alias("b"))
    near = {r.doc_id: r.near for r in b.join(a, F.lit(True)).select("doc_id", spot_signatures.likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    assert near[6] == 1 and near[7] > 0.8 and near[9] < 0.1 and near[0] == 0
