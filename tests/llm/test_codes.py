"""Vector codes, token alignment and BPE encoding against direct computations over small rows."""

import hashlib
import math
import os
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer
from pyspark.sql import functions as F

from trendterms.llm import byte_bpe, token_alignment, vector_codes

RANDOM = np.random.default_rng(11)
MULTI = "byte_bpe_multi_50k.tiktoken"


def made_vectors():
    """Random vectors with repeated, null and unusable ones between them."""
    vectors = [[float(x) for x in RANDOM.normal(0, 0.2, 40).astype(np.float32)] for _ in range(300)]
    rows = [(i, v, i % 3 if i % 7 else None, "x") for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[5], 1, "y") for i in range(40)]
    rows += [(-3, None, 1, ""), (-2, [float("nan")] * 40, 1, ""), (-1, [math.inf] + [0.0] * 39, 1, ""),
             (400, [None] + [0.0] * 39, 1, ""), (401, [], 1, ""), (402, [0.5, 0.5], 1, ""), (None, vectors[9], 2, None), (7, vectors[8], 0, None)]
    return rows


def codes_by_search(rows, parts=16, entries=64, rounds=2):
    """Codes, errors and codebooks from comparing every part with every entry."""
    kept = sorted((r for r in rows if r[1] and len(r[1]) == 40 and all(x is not None and math.isfinite(x) for x in r[1])),
                  key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = -(-40 // parts)
    whole = [[math.floor(256 * x) for x in r[1]] + [0] * (parts * width - 40) for r in kept]
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for v in whole]
    books = [[list(v[p]) for v in cut[:entries]] for p in range(parts)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(books[p]))

    for _ in range(rounds):
        groups = defaultdict(list)
        for v in cut:
            for p in range(parts):
                groups[p, nearest(p, v[p])[1]].append(v[p])
        for (p, i), own in groups.items():
            books[p][i] = [sum(c) // len(own) for c in zip(*own)]
    found = [[nearest(p, v[p]) for p in range(parts)] for v in cut]
    errors = [sum(e for e, _ in f) for f in found]
    labels = defaultdict(int)
    for r, e in zip(kept, errors):
        labels[r[2]] += e
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted((r[0] is None, r[0] or 0, "".join(f"{i:02x}" for _, i in f), e, labels[r[2]], digest)
                  for r, f, e in zip(kept, found, errors))


def test_vector_codes_equal_a_search_of_all_entries(spark):
    rows = made_vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string").repartition(5)
    got = sorted((r[0] is None, r[0] or 0, *r[1:]) for r in vector_codes.compress_vectors(table).collect())
    assert got == codes_by_search(rows)
    assert vector_codes.compress_vectors(table.where("false")).collect() == []


def test_entry_tree_takes_the_first_of_equally_near_entries():
    for size, spread in ((1, 3), (5, 1), (64, 2), (200, 6), (64, 1000)):
        entries, parts = (RANDOM.integers(-spread, spread + 1, (n, 3)) for n in (size, 500))
        all_pairs = ((parts[:, None] - entries) ** 2).sum(axis=2)
        index, error = vector_codes.EntryTree(entries).search(parts)
        assert index.tolist() == all_pairs.argmin(axis=1).tolist() and error.tolist() == all_pairs.min(axis=1).tolist()


def test_decoded_vectors_are_as_far_away_as_their_error_says(spark):
    table = spark.createDataFrame([(i, [float(x) for x in RANDOM.integers(-90, 90, 32) / 256], 0) for i in range(100)],
                                  "vec_id long, embedding array<double>, label int")
    rows = vector_codes.usable_vectors(table)
    books = vector_codes.train_codebooks(rows)
    codes = vector_codes.encode_vectors(rows, books)
    pairs = vector_codes.decode_vectors(codes, books).withColumnRenamed("vector", "decoded").join(codes, "id").join(rows, "id")
    for row in pairs.collect():
        assert round(256**2 * sum((a - b) ** 2 for a, b in zip(row["vector"], row["decoded"]))) == row["error"]


def odd_texts():
    """Texts with every kind of boundary, some of them longer than several chunks."""
    kinds = ["it's", "'ll", " ", "  ", "\n\n", "\t", "日本語、", "é", "123", "!?", "'", "we've", "x", " ", "\x1c", "🙂", "<|endoftext|>"]
    mixed = ["".join(RANDOM.choice(kinds, n)) for n in (1, 2, 3, 10, 50, 200, 200, 200, 2000)]
    return [None, "", " ", *mixed, "a" * 700, " " * 700, "'s" * 300, "''s" * 200, "日本" * 150 + "、" + "語" * 200 + "。x" * 90, "word " * 300,
            "a" * 150 + "、b" * 150 + " end"]


@pytest.mark.parametrize("chunk, overlap", [(byte_bpe.CHUNK, byte_bpe.OVERLAP), (50, 20), (100, 99)])
def test_encoding_in_pieces_equals_encoding_whole_texts(spark, chunk, overlap):
    path = os.path.join(os.environ["TOKENIZER_DIR"], MULTI)
    texts = odd_texts()
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[-1], None), (3, texts[-2], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    whole = byte_bpe.encoding(path)
    got = byte_bpe.decode(byte_bpe.encode(docs, path, chunk, overlap), path).collect()
    expected = [(i, whole.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows]
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r["doc_id"], r["ids"], bytes(r["decoded"])) for r in got), key=order) == sorted(expected, key=order)
    assert byte_bpe.encode(docs.where("false"), path, chunk, overlap).collect() == []


def test_encoded_documents_round_trip(spark, sf001):
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha"))
    made = byte_bpe.encoded_documents(spark, sf001)
    assert made.count() == texts.count()
    assert made.join(texts, "doc_id").where("decoded_sha256 <> sha").count() == 0


def alignment_by_hand(rows, folder):
    """Measures from the two libraries' own tokens, one pair at a time."""
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}

    def groups(text):
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = []
        for i in second.encode(text):
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("\u2581", " ").encode()))
        if any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
            return []
        made, now, at, other = [], ([], []), 0, 0
        while a or b:
            if at <= other:
                i, t = a.pop(0)
                now[0].append(i)
                at += len(t)
            else:
                i, t = b.pop(0)
                now[1].append(i)
                other += len(t)
            if at == other:
                made.append(now)
                now = ([], [])
        return made

    found = [groups(text) if text else [] for _, text, *_ in rows]
    links = [[(a, b) for g in own for a in g[0] for b in g[1]] for own in found]
    count = defaultdict(int)
    for own in links:
        for pair in set(own):
            count[pair] += 1
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    result = []
    for row, own, pairs in zip(rows, found, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        result.append((row[0], sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(pairs),
                       sum(count[p] == most[p[0]] for p in pairs), sum(count[p] for p in pairs),
                       hashlib.sha256(text.encode()).hexdigest() if own else ""))
    return result


def test_alignment_equals_linking_every_pair(spark, sf001, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    texts = odd_texts() + [r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").limit(40).collect()]
    texts += [texts[8]] * 5 + ["a\u2581b", "  two  spaces ", "<unk><s>"]
    rows = [(i, t, "x", 3) for i, t in enumerate(texts)] + [(None, texts[7], None, None), (None, None, None, None), (4, texts[9], None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_id string, copies int").repartition(4)
    expected = sorted(alignment_by_hand(rows, folder), key=str)
    for frequent in (token_alignment.FREQUENT, 20):
        monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
        got = token_alignment.alignment_measures(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
        assert sorted(map(tuple, got.collect()), key=str) == expected
    assert token_alignment.alignment_measures(docs.where("false"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").collect() == []
