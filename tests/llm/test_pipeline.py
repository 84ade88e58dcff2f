"""All stages of the corpus pipeline on a small folder of made-up documents."""

import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, rows, labels = random.Random(3), [], []
    sounds = {"en": ["th", "ea", "ing", "wh", "ck"], "fr": ["eau", "ille", "qu", "é", "oi"]}

    def sentence(lang, n=12):
        return " ".join("".join(rng.choice(sounds[lang]) for _ in range(rng.randint(2, 4))) for _ in range(n)) + "."

    for i in range(240):
        lang = rng.choice(["en", "fr"])
        good = i % 4 != 0
        text = "\n".join(sentence(lang) if good else "BUY $$$ 0000 !!! " * 4 for _ in range(8))
        rows.append((i, text, lang))
        labels.append((i, int(good)))
    english = next(t for i, t, lang in rows if lang == "en" and i % 4)
    shared = " ".join(sentence("en") for _ in range(5))
    rows += [(1000, english, "en"), (1001, english + " end", "en")]
    rows += [(1100 + i, sentence("en", 60) + "\n" + shared + "\n" + sentence("en", 60), "en") for i in range(3)]
    rows += [(1200, shared, "en"), (1300, "字" * 400, None), (1301, None, None), (1302, "", "en")]
    path = str(tmp_path_factory.mktemp("corpus"))
    # Columns with the names that stages use for themselves must come back as they were.
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr(
        "*", "'web' as source", "length(text) as n_chars", "'mine' as possible", "doc_id as removed", "'mine' as node", "'mine' as rejected", "0.5 as score",
    )
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_does_its_work_and_keeps_the_columns(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        kept.append(docs)
    for stage in kept[:4]:
        assert stage.columns == columns
        assert stage.where("possible != 'mine' or removed != doc_id or node != 'mine' or rejected != 'mine' or score != 0.5").isEmpty()
    known, good, single, cut, packed = [{r["doc_id"]: r for r in stage.collect()} for stage in kept]
    assert 1301 not in known and len(known) > 240
    junk = [i for i in known if i < 240 and i % 4 == 0]
    assert sum(i in good for i in junk) < 0.1 * len(junk) and sum(i < 240 and i % 4 > 0 for i in good) > 170
    assert not {1000, 1001} & single.keys() and {1100, 1101, 1102} <= single.keys()
    assert [cut[i]["text"].count("\n") for i in (1100, 1101, 1102)] == [2, 1, 1]
    assert 1200 in single and 1200 not in cut
    assert all(r["n_chars"] == len(r["text"]) for r in cut.values() if r["text"])
    assert set(packed) == set(cut)


def test_the_whole_run(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {"doc_id", "piece", "ids", "sequence_id", "offset"} <= set(rows[0].asDict())
    assert 1000 not in {r["doc_id"] for r in rows}
