"""Importance resampling against a plain computation of every step."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from cropscope.llm.prefix_crc import ngram_crcs
from cropscope.llm.resampling import importance_ranks, resampled

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def grams(text, most):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + k]) for k in range(1, most + 1) for i in range(len(words) - k + 1)]


def odd_texts(n):
    rng = random.Random(n)
    texts = [" ".join("".join(rng.choice("abÀÉ漢0Z'-") for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(0, 60))) for _ in range(n)]
    return texts + ["", None, "...", "x" * 9000 + " y " + "é" * 300, texts[0], texts[1]]


def test_every_run_of_words_has_its_own_crc():
    texts = odd_texts(80)
    for most in (1, 2, 4):
        crcs, features, words = ngram_crcs([(t or "").encode() for t in texts], most)
        at = 0
        for t, n, w in zip(texts, features, words):
            count, expected = grams(t, most)
            assert (n, w) == (len(expected), count)
            assert sorted(crcs[at : at + n].tolist()) == sorted(zlib.crc32(g.encode()) for g in expected)
            at += n
    assert [len(x) for x in ngram_crcs([], 2)] == [0, 0, 0]


def test_ranks_match_a_plain_computation(spark):
    texts, wanted, size = odd_texts(120), ["aba b0 À", None, "b a 漢 ab"], 50
    docs = spark.createDataFrame([(3 * i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string").repartition(5)
    target = spark.createDataFrame([(t, "y") for t in wanted], "text string, key string")
    got = {r["doc_id"]: r for r in importance_ranks(docs, target, percent=30, buckets=size).collect()}
    bags = [[zlib.crc32(g.encode()) % size for g in grams(t, 2)[1]] for t in texts]
    source, aim = Counter(b for bag in bags for b in bag), Counter(zlib.crc32(g.encode()) % size for t in wanted for g in grams(t, 2)[1])
    gain = [
        math.floor(1000 * math.log((aim[b] + 1) * (source.total() + size) / ((source[b] + 1) * (aim.total() + size)))) for b in range(size)
    ]
    scores = {}
    for i, bag in enumerate(bags):
        weight = sum(gain[b] for b in bag) // len(bag) if bag else 0
        h = int(hashlib.sha256(f"7:{3 * i}".encode()).hexdigest()[:8], 16)
        scores[3 * i] = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        r = got[3 * i]
        assert (r["n_features"], r["weight"], r["score"]) == (len(bag), weight, scores[3 * i])
    able = [3 * i for i, t in enumerate(texts) if grams(t, 2)[0] >= 20]
    best = sorted(able, key=lambda k: (-scores[k], k))[: 30 * len(able) // 100]
    assert {k: r["rank"] for k, r in got.items() if r["rank"]} == {k: i + 1 for i, k in enumerate(best)}
    assert {r["doc_id"] for r in resampled(docs, importance_ranks(docs, target, percent=30, buckets=size)).collect()} == set(best)


def test_empty_tables_null_keys_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    empty, text = spark.createDataFrame([], schema), "word " * 30
    assert importance_ranks(empty, empty).count() == 0
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None)], schema)
    rows = importance_ranks(docs, empty, percent=100).collect()
    assert sorted((r["doc_id"] or 0, r["score"] is None, r["rank"] or 0) for r in rows) == [(0, True, 0), (1, False, 1), (1, False, 2), (2, False, 0)]
