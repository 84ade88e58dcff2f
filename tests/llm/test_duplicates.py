"""Near-duplicate joins and passage removal against brute force and hand-made cases."""

import random
from itertools import combinations

import numpy as np
import pytest

from cropscope.llm.bucket_links import bucket_links
from cropscope.llm.components import connected_components
from cropscope.llm.embedding_dedup import embedding_classes
from cropscope.llm.ngram_join import keep_one_per_class, ngram_classes, text_key
from cropscope.llm.passage_dedup import remove_repeats


def words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def linked_groups(n, links):
    """Links per item and smallest item of each component, by brute force."""
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return [sum(i in p for p in links) for i in range(n)], root


def test_ngram_classes_match_brute_force(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(12):
        base = words(rng, rng.randint(30, 120))
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += [texts[0], texts[0], "a b", "A, b!", "", None, "...", "???", " ".join(words(rng, 30_000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = []
    for t in texts:
        w = "".join(c.lower() if c.isalnum() else " " for c in t or "").split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else None)
    links = [
        (a, b) for a, b in combinations(range(len(texts)), 2)
        if (texts[a] or "") == (texts[b] or "") or (sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]))
    ]
    count, root = linked_groups(len(texts), links)
    # Blocks of two rows make every group span many pairs of blocks.
    classes = ngram_classes(docs, block_rows=2)
    got = docs.withColumn("node", text_key(docs["text"])).join(classes, "node").collect()
    assert {r["doc_id"]: (r["n_links"], r["class_id"]) for r in got} == dict(enumerate(zip(count, root)))
    kept = keep_one_per_class(docs, classes).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(set(root))


def test_ngram_classes_of_an_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string, node string, possible boolean"
    assert ngram_classes(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(1, "same text", "x", None), (1, "same text", "x", None), (None, "same text", "y", None)], schema)
    assert [r["n_links"] for r in ngram_classes(docs).collect()] == [2]
    assert [r["doc_id"] for r in keep_one_per_class(docs, ngram_classes(docs)).collect()] == [1]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_embedding_classes_match_brute_force(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(10, 16))
    rows = [(i, (base[i % 10] + rng.normal(size=16) * 0.15).tolist(), i % 2) for i in range(120)]
    rows += [(200, rows[0][1], 0), (201, None, 0), (202, [0.0] * 16, 0), (203, [float("nan")] + [1.0] * 15, 0), (204, rows[0][1], None), (205, [None] + [1.0] * 15, 0), (206, [], 1)]
    got = {r["vec_id"]: r for r in embedding_classes(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), block_rows=4).collect()}
    good = [r for r in rows if r[0] <= 200]
    unit = np.stack([np.array(v) / np.linalg.norm(v) for _, v, _ in good])
    near = unit @ unit.T >= 0.93
    links = [(a, b) for a, b in combinations(range(len(good)), 2) if near[a, b] and good[a][2] == good[b][2]]
    count, root = linked_groups(len(good), links)
    assert {r[0]: (n, good[c][0]) for r, n, c in zip(good, count, root)} == {k: (v["n_links"], v["component_id"]) for k, v in got.items() if k <= 200}
    assert all((got[k]["n_links"], got[k]["component_id"], got[k]["kept"]) == (0, k, True) for k in range(201, 207))


def test_bucket_links_compare_a_repeated_bucket_once(spark):
    tables = spark.createDataFrame([(n, t, 10 + t) for n in range(5) for t in range(3)], "node long, hash_table int, bucket long")
    items = spark.createDataFrame([(n, 1, b"x") for n in range(5)], "node long, weight long, data binary")
    found = bucket_links(tables, items, lambda table, a, b: np.full((len(a), len(b)), table == 0), 2)
    total = {r["node"]: r["sum(links)"] for r in found.groupBy("node").sum("links").collect()}
    assert total == {n: 4 for n in range(5)}


def test_repeated_passages_go_and_other_text_stays(spark):
    rng = random.Random(8)
    passage = ". ".join(" ".join(words(rng, 9)) for _ in range(8))
    own = [". ".join(" ".join(words(rng, 11)) for _ in range(6)) + "." for _ in range(6)]
    texts = {
        5: own[0], 3: own[1] + " " + passage + ". " + own[2], 4: own[3] + " So it was that " + passage + " and so on. " + own[4],
        9: passage, 10: "", 11: None, 12: "short line\nshort line", 13: "é漢😀 " + own[5],
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "'x' as removed", "1 as start")
    got = {r["doc_id"]: r for r in remove_repeats(docs).collect()}
    assert got[4]["start"] == 1 and set(got) == set(texts)
    for i in (3, 5, 10, 11, 12, 13):
        assert got[i]["text"] == texts[i] and got[i]["removed"] == []
    assert len(got[9]["text"].split()) < 15
    assert own[3] in got[4]["text"] and own[4] in got[4]["text"]
    cut = sum(s["end"] - s["start"] for s in got[4]["removed"])
    assert cut > 0.7 * len(passage)
    assert all(texts[4][s["start"] : s["end"]] in passage for s in got[4]["removed"])
    assert remove_repeats(docs.where("doc_id < 0")).count() == 0


@pytest.mark.parametrize("copies", [2, 5])
def test_the_lowest_key_keeps_the_passage(spark, copies):
    text = " ".join(words(random.Random(1), 60)) + "."
    docs = spark.createDataFrame([(i, text) for i in range(copies, 0, -1)], "doc_id long, text string")
    assert [r["doc_id"] for r in remove_repeats(docs).collect() if r["text"] == text] == [1]


def test_common_passages_without_sentence_ends_go_word_by_word(spark):
    rng = random.Random(3)
    texts, expected = [], []
    for n in [19, 20, 21, 51] * 15:
        shared, own = words(rng, n), [[f"x{rng.random()}".replace(".", "") for _ in range(30)] for _ in range(4)]
        texts += [" ".join(own[0] + shared + own[1]), " ".join(own[2] + shared + own[3])]
        expected += [texts[-2], texts[-1] if n < 20 else " ".join(own[2] + own[3])]
    chinese = "".join(chr(0x4E00 + rng.randrange(5000)) for _ in range(25))
    texts += ["甲" + chinese + "乙", "丙" + chinese + "丁", "ha " * 30, "ho " * 50]
    expected += [texts[-4], "丙丁", texts[-2], "ho " * 20]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    got = {r["doc_id"]: r["text"] for r in remove_repeats(docs).collect()}
    assert [got[i].strip() for i in range(len(texts))] == [e.strip() for e in expected]
