"""Corpus operators against brute force, exact round trips or held-out rows.  All texts and contacts are made up."""

import hashlib
import os
import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import (decontaminate, embedding_links, html_text, labelled_contacts, labelled_pages, linking, mixing, ngram_join, personal_data, quality,
                         queries, repeated_text, suffixes, token_files, url_filter, wavelet)

DOCS = "doc_id long, text string, source string, score string"
WORDS = [f"w{k}" for k in range(400)]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Plain texts, near and exact copies, a NULL and an empty one, a long one, and a column with a clashing name."""
    rng = random.Random(2)
    texts = [sentence(rng, 60) for _ in range(20)]
    texts += [texts[0], texts[0], texts[1] + " more", "only three words", None, "", sentence(rng, 5000)]
    return spark.createDataFrame([(k, t, None if k % 5 == 0 else f"s{k % 3}", "x") for k, t in enumerate(texts)], DOCS)


def test_quality_separates_held_out_texts(spark):
    rng = random.Random(3)
    rows = [(k, " ".join(w.upper() + "!!" if k % 2 else w for w in sentence(rng, 40).split()), 1 - k % 2) for k in range(300)]
    table = spark.createDataFrame([*rows, (300, None, 1), (301, "", None)], "doc_id long, text string, quality int")
    weights = quality.train(table, table.where("doc_id < 200").select("doc_id", "quality"))
    scored = table.select("doc_id", "quality", quality.quality_score(table, weights).alias("s")).where("doc_id >= 200").collect()
    assert all((r.s >= 0.5) == (r.quality == 1) for r in scored if r.doc_id < 300)
    assert all(0 <= r.s <= 1 for r in scored)
    empty = table.limit(0)
    assert not quality.train(empty, empty).any()


def test_links_equal_brute_force(docs):
    sets = {}
    for r in docs.collect():
        words = re.findall(r"[a-z0-9]+", r.text or "")
        sets[r.doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    near = {a: {b for b in sets if a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets}
    got = {r.doc_id: r for r in ngram_join.link_similar_texts(docs).collect()}
    assert {k: r.n_links for k, r in got.items()} == {k: len(v) for k, v in near.items()}
    assert got[20].class_id == got[21].class_id == 0 and got[22].class_id == 1 and got[24].class_id == 24
    assert ngram_join.link_similar_texts(docs.limit(0)).count() == 0


def test_crowded_buckets_are_compared_in_blocks(spark):
    rng = random.Random(4)
    base = sentence(rng, 200).split()
    table = spark.createDataFrame([(k, " ".join([*base, f"end{k}"])) for k in range(40)], "doc_id long, text string")
    got = ngram_join.link_similar_texts(table, limit=5, block=7).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 39)}


def test_similar_sets_meet_at_the_last_level():
    shared, own = (np.random.default_rng(9).integers(0, 1 << 64, (20_000, n), np.uint64) for n in (8, 2))
    grams = np.stack([np.column_stack([shared, own[:, k]]) for k in (0, 1)], axis=1)  # pairs at a similarity of 0.8
    runs = linking.runs_needed(0.995, 0.8, 3)
    last = ngram_join.chosen_paths(grams.ravel(), np.arange(40_000) * 9, runs, 3).reshape(20_000, 2, runs, 3)[..., -1]
    assert (last[:, 0] == last[:, 1]).any(axis=1).mean() >= 0.995


def test_vectors_with_odd_rows(spark):
    v = [1.0, 0.0, 0.2]
    rows = [(1, v, 1), (2, v, 1), (3, [1.0, 0.1, 0.2], 1), (4, v, 2), (5, v, None), (6, None, 1), (7, [0.0, 0.0, 0.0], 1), (8, [1.0, None, 0.0], 1),
            (9, [float("nan"), 1.0, 0.0], 1), (10, [0.0, 1.0, 0.0], 1)]
    got = embedding_links.link_similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {k: (2, 1) if k < 4 else (0, k) for k in range(1, 11)}


def test_small_labels_beside_a_split_one(spark):
    rng = np.random.default_rng(8)
    labels = np.repeat(np.arange(6), [150, 28, 25, 9, 4, 2])
    vectors = rng.standard_normal((len(labels), 16))[np.arange(len(labels)) // 3] + 0.2 * rng.standard_normal((len(labels), 16))
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    table = spark.createDataFrame([(k, v.tolist(), int(c)) for k, (v, c) in enumerate(zip(vectors, labels))],
                                  "vec_id long, embedding array<double>, label int")
    got = embedding_links.link_similar_vectors(table, limit=30).collect()
    assert {r.vec_id: r.n_links for r in got} == dict(enumerate((near.sum(axis=1) - 1).tolist()))


def test_mix_reaches_targets(spark, docs):
    sizes = spark.createDataFrame([(k, "abc"[k % 3], 10) for k in range(3000)], "doc_id long, source string, size long")
    plan = mixing.mixing_plan(sizes)
    rows = mixing.copies_of_each(sizes, plan).select("d.source", "p.target", (F.col("d.size") * mixing.copies()).alias("taken"))
    for r in rows.groupBy("source", "target").agg({"taken": "sum"}).collect():
        assert r["sum(taken)"] == pytest.approx(r.target, rel=0.01)
    capped = spark.createDataFrame([(1, "a", 1), (2, "b", 100), (3, None, 0)], "doc_id long, source string, size long")
    assert {r.source: r.target for r in mixing.source_targets(capped).collect()} == {"a": 3.0, "b": 98.0, None: 0.0}
    assert mixing.mix(docs).columns == docs.columns and mixing.mix(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def labeller():
    return html_text.train_labeller(labelled_pages.labelled_pages())


def test_main_text(labeller):
    page = """<body class="with-sidebar"><header><h1>Site</h1></header><div class=cookie-notice><p>We use cookies to make this site better.</p></div>
    <h2>Title</h2><p>First &eacute; part with <a href=x>a link</a> in it.<p>Short.</p><div class="ad">Buy now!</div><script>"<p>no</p>"</script>
    <p>Last part, long enough to be a text.</p><form><label>Name</label></form><section id="comments"><p>I disagree with all of this.</p></section>
    <footer>c</footer>"""
    assert html_text.main_text(page, labeller) == "Title\nFirst é part with a link in it.\nShort.\nLast part, long enough to be a text."
    assert [html_text.main_text(x, labeller) for x in ("", "<p", "<nav><a>Home</a></nav>")] == ["", "", ""]


def test_cut_corrects_what_costs_alone_get_wrong(labeller):
    """On made-up pages that the labeller hasn't seen."""
    alone, wrong = html_text.Labeller(labeller.weights), {"alone": 0, "cut": 0, "all": 0}
    for html, text in labelled_pages.labelled_pages(400, seed=5):
        blocks, lines = html_text.page_blocks(html), text.split("\n")
        wrong["all"] += len(blocks)
        for name, used in (("alone", alone), ("cut", labeller)):
            wrong[name] += sum(keep != (b.text in lines) for b, keep in zip(blocks, html_text.label_blocks(blocks, used)))
    assert wrong["cut"] < 0.6 * wrong["alone"] and wrong["cut"] < 0.01 * wrong["all"]
    links = "<div class=box><h3>Stay in touch</h3>" + "<p><a href=x>Follow us</a></p>" * 4 + "</div>"
    article = f"<h1>Big news</h1><p>{'word ' * 60}</p><p><a href=y>The whole report</a></p><p>{'word ' * 60}</p>"
    kept = html_text.main_text(f"{links}<div class=row>{article}</div>", labeller)
    assert "The whole report" in kept and "Stay in touch" not in kept


@pytest.mark.parametrize("length", [3, 60])
def test_adverts_deep_in_an_article(labeller, length):
    for name in labelled_pages.BOILERPLATE_NAMES:
        for element in ("div", "p"):
            page = (f'<main class=content><article class="post entry"><h1>Title</h1><div class="entry-content"><p>{"word " * 50}</p>'
                    f'<{element} class="{name}">{"buy " * length}</{element}><p>{"word " * 50}</p></div></article></main>')
            assert html_text.main_text(page, labeller).count("\n") == 2 and "buy" not in html_text.main_text(page, labeller)


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(5)
    for _ in range(200):
        costs = [rng.uniform(-1, 1) for _ in range(7)]
        ties = {(a, b): rng.uniform(0, 1) for a in range(7) for b in range(a + 1, 7) if rng.random() < 0.5}

        def cost(labels):
            return sum(-c if (c > 0) != on and c < 0 else c if (c > 0) != on else 0 for c, on in zip(costs, labels)) + sum(
                t for (a, b), t in ties.items() if labels[a] != labels[b])

        best = min(cost([bool(m >> k & 1) for k in range(7)]) for m in range(128))
        assert cost(html_text.minimum_cut(costs, ties)) == pytest.approx(best)


def test_personal_data(spark):
    tagger = personal_data.train_tagger(labelled_contacts.labelled_texts())
    text = "Mail ann@example.com or +1 (212) 555-0147, from 10.0.0.1 and 999.1.1.1; card 4111 1111 1111 1111. Please call 212-555-0199 again"
    table = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    got = [[(s.kind, text[s.start:s.end], s.strict) for s in r.found]
           for r in table.orderBy("doc_id").select(personal_data.find_personal_data(table, tagger).alias("found")).collect()]
    assert got == [[("email", "ann@example.com", True), ("phone", "+1 (212) 555-0147", True), ("ip", "10.0.0.1", True),
                    ("card", "4111 1111 1111 1111", True), ("phone", "212-555-0199", False)], [], []]
    zeros = "0" * 5000
    assert personal_data.pattern_spans(f"{zeros}10.0.0.{zeros}") == [(0, 1, 10_007)]
    assert not personal_data.pattern_spans(f"{zeros}256.0.0.1")
    assert len(personal_data.pattern_spans("a" * 200_000 + "@" + "1" * 200_000)) == 0  # linear in long words


def test_long_addresses_are_tagged():
    tagger = personal_data.train_tagger(labelled_contacts.labelled_texts())
    address = "annamariaelisabeth.vonderhohenbergstrasse@müller.example"
    text = f"Please write to {address} again"
    assert personal_data.tagged_spans([text], tagger) == [[(16, 0, 16 + len(address))]]


def test_contacts_are_counted_by_kind(spark, tmp_path):
    text = "ann@example.com, bob@example.org and 10.0.0.1"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    first, second = queries.find_contacts(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert (first.n_email, first.n_ip, first.n_card, first.n_phone) == (2, 1, 0, 0)
    assert first.base_sha256 == hashlib.sha256(b"email:0:15,email:17:32,ip:37:45").hexdigest()
    assert (second.n_email, second.spans, second.base_sha256) == (0, "", hashlib.sha256(b"").hexdigest())


def test_token_files_round_trip(spark, docs, tmp_path):
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    path = f"file://{tmp_path}/tokens"
    token_files.write_token_files(docs, path, tokenizer, segment_ids=500)
    encoder, start = token_files.Tokenizer.from_str(tokenizer), 0
    got = sorted(token_files.describe_documents(spark, path).collect())
    for row, doc in zip(got, docs.orderBy("doc_id").collect(), strict=True):
        ids = np.array([*encoder.encode(doc.text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(row) == (doc.doc_id, start, len(ids), token_files.zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_words_are_encoded_as_by_the_tokenizer():
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    # Letters that normalisation takes apart, marks, capitals with two small forms, special tokens, signs and odd spaces.
    words = ["হয়,", "হয়", "साफ़.", "བཀྲ་ཤིས།", "ΟΔΟΣ", "İzmir", "Été!", "ß$$$", "x²", "١٢٣", "don't", "''s", "a_b-12", "a<|endoftext|>b", "a\x1cb", "\0", "ﬁ", "🙂a"]
    texts = [*words, " ".join(words), "", *(f"a{chr(c)}b{chr(c)}, {chr(c)}1" for c in range(1, 0x3100, 3))]
    plain = token_files.Tokenizer.from_str(tokenizer)
    got = token_files.WordEncoder(tokenizer).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_wavelet_matrix_lookups():
    ids = np.random.default_rng(6).integers(0, 50, 3000).astype(np.uint16)
    matrix = wavelet.WaveletMatrix.build(ids, 6)
    assert (matrix.ids() == ids).all() and all(matrix.access(k) == ids[k] for k in range(0, 3000, 41))
    assert all(matrix.count(t, 10, 2000) == (ids[10:2000] == t).sum() for t in range(64))
    assert [matrix.locate(7, k) for k in range(matrix.count(7))] == np.flatnonzero(ids == 7).tolist()


@pytest.mark.parametrize("crowd", [20_000, 1])
def test_repeated_text_equals_brute_force(spark, docs, monkeypatch, crowd):
    monkeypatch.setattr(repeated_text, "CROWD", crowd)
    seen, expected = set(), {}
    table = docs.union(spark.createDataFrame([(100, "é" * 300, None, "x")], DOCS))
    for r in table.orderBy("doc_id").collect():
        data = (r.text or "").encode()
        gone = set()
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(data[k:k + 100])
        expected[r.doc_id] = hashlib.sha256(bytes(c for k, c in enumerate(data) if k not in gone)).hexdigest()
    assert {r.doc_id: hashlib.sha256(r.kept).hexdigest() for r in repeated_text.remove_repeats(table).collect()} == expected


def test_equal_suffixes_of_periodic_text():
    data = np.frombuffer(b"abcab" * 40 + b"abcabx" * 10, np.uint8)
    starts, seen = np.arange(len(data) - 19), {}
    expected = [seen.setdefault(data[s:s + 20].tobytes(), k) for k, s in enumerate(starts)]
    assert suffixes.first_equal(data, starts, 20).tolist() == expected


def test_urls(spark):
    rows = [(k, f"https://{'good' if k % 2 else 'cheap-pills'}{k}.example.{'org' if k % 2 else 'net'}/{'fr' if k % 2 else 'buy'}/{k}") for k in range(200)]
    rows += [(200, None), (201, "no scheme"), (202, "http://X.Example.COM/de/1?q"), (203, "http://cheap-pills.example.com/buy/9"), (204, "http://a.net")]
    got = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), ["org/fr/"], ["net/", "example.com/de/"]).collect()}
    assert got[1].verdict == "allow" and got[2].verdict == "block" and (got[2].rule, got[1].rule) == ("net/", "org/fr/")
    assert (got[202].host, got[202].path, got[202].rule) == ("x.example.com", "/de/1", "example.com/de/")
    assert got[200].host == got[201].path == "" and got[200].verdict == "allow" and got[203].verdict == "block" and got[204].rule is None


def test_passages(spark):
    rng = random.Random(7)
    item = sentence(rng, 30)
    table = spark.createDataFrame([(1, f"{sentence(rng, 50)} {item.upper()}, {sentence(rng, 50)}"), (2, item), (3, None), (4, "A short one here")],
                                  "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, item), (11, item[3:]), (12, "short ONE"), (13, None)], "item_id long, text string")
    for size in (200_000, 5):  # in one automaton, and in one for each item
        got = {r.doc_id: r.passages for r in decontaminate.find_passages(table, benchmark, automaton_words=size).collect()}
        assert [(got[k].n_words, [(s.first, s.last) for s in got[k].spans], got[k]["items"]) for k in (1, 2, 3, 4)] == [
            (130, [(50, 80)], ["10", "11"]), (30, [(0, 30)], ["10", "11"]), (0, [], []), (4, [(1, 3)], ["12"])]
    clean = {r.doc_id: r.text for r in decontaminate.remove_passages(table, benchmark).collect()}
    assert set(clean) == {1, 3, 4} and item.upper() not in clean[1] and clean[3] is None
