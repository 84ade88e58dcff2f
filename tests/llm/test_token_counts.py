"""Token counts against the libraries on whole texts."""

import os
import random

import pyarrow as pa
import pytest

from cropscope.llm.token_counts import _counter, count_all, safe_boundary, split_text, token_counts


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def odd_texts():
    rng = random.Random(11)
    texts = ["".join(rng.choice(" aab'stl  \n\t.,;é漢字ア한😀\x1c!!--001|<>") for _ in range(rng.randint(0, 400))) for _ in range(300)]
    return texts + [None, "", " ", "a <|endoftext|> b", "x<|endoftext|>" * 40, "word " * 900, "漢字。" * 500, "a" * 3000, "don't. 'Tis" * 70]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(spark, tokenizers, file):
    path, texts = os.path.join(tokenizers, file), odd_texts()
    if file.endswith(".json"):
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(path)
        expected = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    else:
        import sentencepiece

        expected = [len(x) for x in sentencepiece.SentencePieceProcessor(model_file=path).encode([t or "" for t in texts])]
    # The text column has the name of a result, which replaces it.
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, n_bytes string").repartition(3)
    got = {r["doc_id"]: r for r in token_counts(docs, path, text="n_bytes", limit=100).collect()}
    assert [got[i]["n_tokens"] for i in range(len(texts))] == expected
    assert all(r["n_bytes"] == len((texts[i] or "").encode()) and r["over_limit"] == (expected[i] > 100) for i, r in got.items())
    assert token_counts(docs.where("false"), path, text="n_bytes").count() == 0


def test_parts_of_long_texts_add_up(tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    with open(path, "rb") as f:
        count, boundary = _counter(path, f.read())
    texts = [t or "" for t in odd_texts()]
    for most in (1, 7, 60):
        parts = [list(split_text(t, boundary, most)) for t in texts]
        assert ["".join(p) for p in parts] == texts and max(map(len, parts)) > 100 // most
        assert [sum(count(p)) for p in parts] == count(texts)
    assert count_all(pa.array(texts), count, boundary, batch_bytes=500).tolist() == count(texts)


def test_tokenizers_without_safe_places_get_whole_texts():
    assert safe_boundary({"pre_tokenizer": {"type": "Whitespace"}}) is None
    assert list(split_text("a b " * 9, None, 3)) == ["a b " * 9]
    marked = safe_boundary({"pre_tokenizer": {"type": "ByteLevel"}, "added_tokens": [{"content": "two words"}]})
    assert not marked.search("two words") and marked.search("two,words")
