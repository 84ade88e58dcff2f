"""Classifiers, tokenisation, packing, fingerprints, pages and archives on small rows."""

import hashlib
import os
import random
import struct

import numpy as np
import pytest

from cropscope.llm import fingerprints, language_id, line_quality, packing, queries, warc
from cropscope.llm.html_text import extract_text, visible_text
from cropscope.llm.piece_encoder import PieceTransducer, encode_pieces


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def test_held_out_languages_and_quality(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, folder).where("held_out").join(docs, "doc_id").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.98
    assert np.mean([r["rejected"] for r in found]) < 0.01
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = queries.document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r["quality"] == r["predicted"] for r in scored]) > 0.95


def test_a_language_left_out_of_the_training_is_rejected(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).where("lang is not null")
    model = language_id.fit_languages(docs.where("lang != 'en'"))
    found = language_id.identify_languages(docs.where("length(text) > 200"), model).select("lang", "rejected").collect()
    assert np.mean([r["rejected"] for r in found if r["lang"] == "en"]) > 0.9
    assert np.mean([r["rejected"] for r in found if r["lang"] != "en"]) < 0.02


def test_copies_take_no_room_in_the_language_sample(spark):
    docs = spark.createDataFrame([(f"text {i % 40}", "en") for i in range(4000)], "text string, lang string")
    assert language_id.training_sample(docs, 500).count() == 40


def test_classifiers_on_odd_rows(spark):
    rows = [(1, "the cat sat on the mat", "en", 1), (2, "le chat est sur la table", "fr", 0), (3, None, "en", 1), (4, "", None, 0), (5, "123 !?", "fr", 0), (6, "漢字", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    model = language_id.fit_languages(docs)
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(docs, model).collect()}
    assert got[1] == "en" and got[2] == "fr" and got[3] == got[4] == got[5] == "und" and got[6] in ("en", "fr")
    nothing = language_id.fit_languages(docs.where("false"))
    assert {r["lang_pred"] for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}
    quality = line_quality.fit_line_quality(docs, docs.select("doc_id", docs["score"].alias("quality")))
    assert all(0 <= r["score"] <= 1 for r in line_quality.score_quality(docs, quality).collect())
    unlabelled = line_quality.fit_line_quality(docs, docs.select("doc_id", docs["score"].alias("quality")).where("false"))
    assert {r["score"] for r in line_quality.score_quality(docs, unlabelled).collect()} == {0.5}


def test_letters_of_all_scripts_and_no_other_signs(spark):
    # Gothic and Deseret letters lie beyond the basic plane.
    rows = [("𐌰𐌱𐌲𐌳 𐌴𐌵𐌶 " * 5, "got"), ("𐐀𐐁𐐂 𐐃𐐄𐐅 " * 5, "x-deseret"), ("½ ² ① 12", None), ("², a", "en")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = {r["text"]: r["lang_pred"] for r in language_id.identify_languages(docs, language_id.fit_languages(docs)).collect()}
    assert [found[t] for t, _ in rows] == ["got", "x-deseret", "und", "en"]


def test_line_marginals_match_enumeration():
    rng = np.random.default_rng(3)
    e, t = rng.normal(size=(1, 5)), rng.normal(size=(2, 2))
    f, b = line_quality._pass(e, np.ones((1, 5), bool), t)
    weight = np.zeros((5, 2))
    for states in np.ndindex(*[2] * 5):
        w = np.exp(sum(s * x for s, x in zip(states, e[0])) + sum(t[i, j] for i, j in zip(states, states[1:])))
        for i, s in enumerate(states):
            weight[i, s] += w
    assert np.allclose(1 / (1 + np.exp(-(f + b)))[0], weight[:, 1] / weight.sum(axis=1))


def test_packed_pieces_hold_all_tokens_without_gaps(spark, tokenizers):
    from tokenizers import Tokenizer

    file = os.path.join(tokenizers, "byte_bpe_50k.json")
    rng = random.Random(2)
    texts = ["".join(rng.choice(" aab'stl  \n\t.,é漢😀\x1c!!--001") for _ in range(rng.randint(0, 300))) for _ in range(200)] + [None, "", "<|endoftext|>", "a <|endoftext|> b", "x.<|endoftext|><|endoftext|>  <|endoftext|>y|", "word " * 900]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack(packing.token_pieces(docs, file, capacity=64), capacity=64).collect()
    plain = Tokenizer.from_file(file)
    whole, bins = {}, {}
    for r in sorted(rows, key=lambda r: r["piece"]):
        assert r["start"] == len(whole.get(r["doc_id"], b"")) // 4 and len(r["ids"]) == 4 * r["length"]
        whole[r["doc_id"]] = whole.get(r["doc_id"], b"") + r["ids"]
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, t in enumerate(texts):
        assert np.frombuffer(whole[i], "<u4").tolist() == plain.encode(t or "", add_special_tokens=False).ids + [0]
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(bins) <= 1.03 * sum(r["length"] for r in rows) / 64 + 1
    assert packing.pack(packing.token_pieces(docs.where("false"), file)).count() == 0


def test_large_items_share_a_sequence_with_one_other():
    runs = packing.plan_sequences({60: 3, 40: 5, 34: 2, 10: 4, 1: 7}, 100)
    bins = {}
    for length, _, n, sequence, _ in runs:
        for i in range(n):
            bins.setdefault(sequence + i, []).append(length)
    assert all(sum(b) <= 100 and sum(x > 33 for x in b) <= 2 for b in bins.values())
    assert sorted(x for b in bins.values() for x in b) == sorted([60] * 3 + [40] * 5 + [34] * 2 + [10] * 4 + [1] * 7)
    assert len(bins) == 5


def test_pieces_equal_the_library_and_decode_back(spark, tokenizers):
    import sentencepiece

    file = os.path.join(tokenizers, "piece_bpe_32k.model")
    with open(file, "rb") as f:
        own = PieceTransducer(f.read())
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    rng = random.Random(5)
    texts = ["".join(rng.choice(" aabnsting  \n\t.,é漢😀\x00ﬁ!--==00") for _ in range(rng.randint(0, 50))) for _ in range(2000)]
    texts += [" " * n + "the cat" for n in range(40)] + ["International organisations, unfortunately: 3.14", "a" * 300]
    for t in texts:
        assert own.encode(t).tolist() == library.encode(t) and own.decode(own.encode(t)) == t, repr(t)
    rows = encode_pieces(spark.createDataFrame([(1, None), (2, ""), (3, "a b")], "doc_id long, text string"), file).collect()
    assert [(r["pieces"] is None, r["decoded"]) for r in rows] == [(True, None), (False, True), (False, True)]


def test_weighted_pieces_take_the_cheapest_path(tokenizers):
    import sentencepiece

    with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as f:
        # The same pieces, declared as a unigram model. Scores of -1e9 would exhaust the library's single precision.
        model = f.read().replace(struct.pack("<f", -1e9), struct.pack("<f", -4e4)) + bytes([18, 2, 24, 1])
    library, transducer = sentencepiece.SentencePieceProcessor(model_proto=model), PieceTransducer(model)
    rng = random.Random(5)
    words = ["the", "unbelievable", "international", "x1y2", "ﬁ", "😀", "漢字かな", "don't", "  ", "...", "Größe", "\n", "aaaaaaa"]
    texts = ["", " ", "😀", *["".join(rng.choice(words) + rng.choice(["", " "]) for _ in range(rng.randrange(1, 20))) for _ in range(500)]]
    for text, ids in zip(texts, transducer.encode_all(texts)):
        assert ids.tolist() == library.encode(text), text
        assert transducer.decode(ids) == text


def test_sketch_differences_and_edited_texts(spark):
    rng = random.Random(9)
    texts = [" ".join(f"w{rng.randrange(900)}" for _ in range(rng.randint(0, 800))) for _ in range(30)]
    a, b = fingerprints.paragraph_digests(texts), fingerprints.paragraph_digests(texts[::-1])
    owner, digest = fingerprints.differences(a, b, 30, size=6)
    assert set(zip(owner.tolist(), digest.tolist())) == set(zip(*(x.tolist() for x in a))) ^ set(zip(*(x.tolist() for x in b)))
    texts += [None, "", "é漢😀x", texts[0]]
    docs = spark.createDataFrame([(3 * i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: r for r in fingerprints.edited_fingerprints(docs, part_chars=5000).collect()}
    full = [t or "" for t in texts]
    for i, t in enumerate(full):
        edited = t[: len(t) - len(t) // 2] + full[(i + 1) % len(full)][: len(t) // 2]
        assert got[3 * i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and got[3 * i]["n_chars"] == len(t)
        assert 0 <= got[3 * i]["near_edited"] <= 1 and 0 <= got[3 * i]["near_next"] <= 1
    assert got[0]["fingerprint"] == got[3 * (len(texts) - 1)]["fingerprint"] and got[3 * (len(texts) - 1)]["near_next"] == 1


def test_visible_text_of_pages(spark):
    page = (
        "<title>no</title><p>One <b>two</b>  three<p>Four<br>five<ul><li>a<li>b<ol><li>x<li>y</ol><li>c</ul>"
        "<table><tr><th>Name<th>N<tr><td>apple<td>1<tr><td>fig<td>22</table>tail <span hidden>no</span>"
        "<div style='display: none'>no</div><script>var t='</p>';</script>&amp; <pre>a  b\n  c</pre>"
    )
    assert visible_text(page) == "One two three\n\nFour\nfive\n\n- a\n- b\n  1. x\n  2. y\n- c\n\nName   N\napple  1\nfig    22\n\ntail &\n\na  b\n  c"
    assert visible_text("<div>" * 20_000 + "x") == "x" and visible_text("a < b <3") == "a < b <3"
    pages = spark.createDataFrame([(1, None, "old"), (2, "<p>x", "old")], "page_id long, html string, text string")
    assert [r["text"] for r in extract_text(pages).collect()] == ["", "x"]


@pytest.mark.parametrize("page, text", [
    ('<a title="the hidden gem">text</a> <div class="menu hidden wide">menu</div>', "text\nmenu"),
    ('<p title="style=display:none">a<p data-hidden=1>b<p style="color: red; /* display:none; */">c', "a\n\nb\n\nc"),
    ("<p HIDDEN>a</p><p style='color:red;DISPLAY : none !important; display:block'>b</p><i style=visibility:hidden>c</i>d", "d"),
    ("<p>Half is <math><mfrac><mn>1</mn><mn>2</mn></mfrac><annotation>\\frac12</annotation></math> here", "Half is 1 2 here"),
    ("a<svg> <title/><defs><text>no</text></defs><path d='M0'/><text>North</text><text>South</text></svg>b<svg/>c", "a\nNorth\nSouth\nbc"),
    ("<p>Size <select><optgroup label=Adults><option>small<option selected>large</select> only", "Size\nAdults\nsmall\nlarge\nonly"),
    ("<svg><path><p>after an open drawing", "after an open drawing"),
    ("<div style=visibility:hidden>no<ul><li>no<li style=visibility:visible>yes</ul>no</div>", "- yes"),
])
def test_only_hidden_elements_are_left_out(page, text):
    assert visible_text(page) == text


def test_blocks_in_table_cells_keep_their_lines():
    inner = "<table><tr><td>apple<td>1<tr><td>fig<td>22</table>"
    page = f"<table><tr><td>a<td>b<tr><td><p>One<p>Two<ul><li>x<li>y</ul><td>{inner}<tr><td>long<td>c</table>"
    assert visible_text(page) == "a     b\n\nOne\n\nTwo\n\n- x\n- y\n\napple  1\nfig    22\n\nlong  c"


@pytest.mark.parametrize("rows, text", [
    ("<tr><th colspan=2>Name<th>Age<tr><td>Ann<td>Lee<td>30", "Name      Age\nAnn  Lee  30"),
    ("<tr><td rowspan=2>Bo<td>x<td>1<tr><td>y<td>2<tr><td>Cy<td>z<td>3", "Bo  x  1\n    y  2\nCy  z  3"),
    ("<tr><td rowspan=0>a<td>b<tr><td>c<tr><td>d", "a  b\n   c\n   d"),
    ("<tr><td colspan=none>a<td colspan=99999>b<td>c<tr><td>d<td rowspan=-1>e", "a  b  c\nd  e"),
])
def test_cells_over_several_columns_and_rows(rows, text):
    assert visible_text(f"<table>{rows}</table>") == text


def test_archives_store_equal_payloads_once(spark):
    rows = [(1, "http://a/ b", "x" * 2000), (2, None, "x" * 2000), (7, "u", "x" * 2000), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "é" * 999)]
    records = {r["record_id"]: r for r in warc.archived(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(records) == 7 and all(r["gap"] is None for r in records.values())
    kinds = {int(k.split(":")[-1].rstrip(">")): (r["type"], r["refers_to"]) for k, r in records.items()}
    assert kinds[1] == kinds[2] == ("revisit", "<urn:record:7>") and {kinds[i][0] for i in (3, 4, 5, 6, 7)} == {"response"}
    for i, _, html in rows:
        r, payload = records[f"<urn:record:{i}>"], (html or "").encode()
        assert r["full_length"] == len(payload) and r["payload_digest"] == "sha1:" + hashlib.sha1(payload).hexdigest()


def test_reader_recovers_records_behind_damage():
    def plain(n: int) -> bytes:
        body = b"HTTP/1.1 200 OK\r\n\r\n" + b"text %d " % n * 50
        return b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <%d>\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (n, len(body), body)

    members = [warc._member(plain(n).decode()) + b"\0" for n in range(4)]
    # Deliberately damaged for the test: the second member is cut short, and junk stands before the last.
    data = members[0] + members[1][:60] + members[2] + b"junk" + members[3] + plain(4) + plain(5)[:-30]
    rows = list(warc.salvage(data))
    assert [r.get("record_id") for r in rows] == ["<0>", None, "<2>", None, "<3>", "<4>", None]
    assert [(r["offset"], r["size"]) for r in rows if r.get("gap")][0] == (len(members[0]), 60)
    assert sum(r["size"] for r in rows) == len(data)
    assert list(warc.salvage(b"")) == []


def test_records_with_very_long_headers_are_sound():
    body = b"HTTP/1.1 200 OK\r\n\r\ntext"
    record = b"WARC/1.1\r\nWARC-Record-ID: <a>\r\nX-Long: " + b"x" * 2_000_000 + b"\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body)
    for data in (record + record, (warc._member(record.decode()) + b"\0") * 2):
        assert [(r.get("gap"), r.get("payload")) for r in warc.salvage(data)] == [(None, b"text")] * 2
