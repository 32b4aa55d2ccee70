"""Corpus operators against plain versions of what they compute, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

import corpus_pipeline
from plaza.llm import graph, innerproduct, language, lines, mixing, packing, repeats, simhash, toxicity, vectorgraph, webtext

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, `row` string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts():
    """Made-up documents: copies, near copies, shared passages, null and empty texts."""
    draw = random.Random(3)
    words = ["ka", "lo", "mi", "ne", "pu", "ra", "so", "ti", "vu", "wey", "zan", "The", "be."]
    some = lambda n: " ".join(draw.choice(words) for _ in range(n))
    base = [some(draw.choice([3, 30, 90])) + draw.choice([" ", "\n", "\t "]) + some(40) for _ in range(30)]
    passage = some(26)
    out = [*base, base[0], base[1] + " more", None, "", " \n ", passage + "\n" + some(8), some(9) + "\n" + passage, some(3000)]
    return [(i * 7, t, "en", f"s{i % 3}" if i % 5 else None, 0, "x") for i, t in enumerate(out)]


@pytest.fixture(scope="module")
def rows():
    return texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 100), (90, 80)], "a bigint, b bigint")
    found = {r["node"]: r["component"] for r in graph.connected_components(edges).collect()}
    assert found == {i: 0 for i in range(61)} | {80: 80, 90: 80}


def test_packing_is_whole_and_dense(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    found = packing.pack_documents(docs, TOKENIZER, size=256, keep_ids=True).toPandas().sort_values(["sequence_id", "offset"])
    for doc_id, part in found.groupby("doc_id"):
        text = next(r[1] for r in rows if r[0] == doc_id)
        assert [i for ids in part.sort_values("piece").ids for i in ids] == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    sequences = found.groupby("sequence_id").length
    assert (sequences.cumsum() - found.length == found.offset).all() and sequences.sum().max() <= 256
    assert len(sequences) <= 1.05 * found.length.sum() / 256 + 1


def test_pipeline_returns_token_ids(spark, docs):
    found = corpus_pipeline.packed(spark, docs, "").collect()
    assert found and all(len(r["ids"]) == r["length"] for r in found)


def test_plan_holds_every_piece():
    counts = np.random.default_rng(1).integers(0, 50, 129)
    counts[0] = 0
    plan = packing.plan_sequences(counts, 128)
    held = np.zeros(129, int)
    for lengths, n in plan:
        assert sum(lengths) <= 128
        for length in lengths:
            held[length] += n
    assert (held == counts).all()


def test_repeated_passages(docs, rows):
    first, wanted = {}, {}
    split = {r[0]: (r[1] or "").encode().split() for r in rows}
    windows = lambda w: [tuple(w[p : p + 20]) for p in range(len(w) - 19)]
    for i, w in sorted(split.items()):
        for p, window in enumerate(windows(w)):
            first.setdefault(window, (i, p))
    for i, w in split.items():
        gone = {q for p, window in enumerate(windows(w)) if first[window] < (i, p) for q in range(p, p + 20)}
        wanted[i] = (len(w), len(gone), hashlib.sha256(b" ".join(x for q, x in enumerate(w) if q not in gone)).hexdigest())
    found = repeats.remove_repeats(docs, describe=repeats.words_sha256)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == wanted


def test_fingerprints_and_groups(docs, rows):
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: int(r["fingerprint"], 16) for i, r in found.items()}
    groups = {i: i for i in prints}
    for _ in prints:
        groups = {i: min(groups[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert {i: r["component_id"] for i, r in found.items()} == groups
    assert prints[next(r[0] for r in rows if r[1] is None)] == 0
    twice = simhash.keep_one_of_each(docs.union(docs))
    assert sorted(r["doc_id"] for r in twice.collect()) == sorted(set(groups.values())) and twice.columns == docs.columns


def without_similar_lines(rows):
    """What ``remove_similar_lines`` returns, by comparing every line with all earlier ones."""
    shingles = lambda w: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}
    seen, wanted = [], {}
    for row in rows:
        kept = []
        for line in (row[1] or "").split("\n"):
            s = shingles(line.encode().split())
            words = bool(line.strip())
            if not (words and any(len(s & o) >= 0.8 * len(s | o) - 1e-9 for o in seen)):
                kept.append(line)
            if words:
                seen.append(s)
        wanted[row[0]] = "\n".join(kept)
    return wanted


def test_similar_lines(docs, rows):
    assert {r["doc_id"]: r["text"] for r in lines.remove_similar_lines(docs).collect()} == without_similar_lines(rows)


def test_lines_that_drift_from_the_first(spark):
    # Made-up lines: each matches the two before it, but only two match the earliest.
    rows = [(n, " ".join(f"w{i}" for i in range(3 * n, 3 * n + 60))) for n in range(12)]
    wanted = without_similar_lines(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r["doc_id"]: r["text"] for r in lines.remove_similar_lines(docs).collect()} == wanted
    assert [n for n, text in wanted.items() if text] == [0]


def test_mix_meets_its_budgets(docs):
    found = mixing.mix(docs).toPandas()
    assert (found.taken <= 2 * found["size"]).all() and abs(found.taken.sum() - 1.5 * found["size"].sum()) <= 3
    again = mixing.mix(docs.repartition(5)).toPandas()
    assert dict(zip(found.doc_id, found.taken)) == dict(zip(again.doc_id, again.taken))
    assert mixing.mix_documents(docs).columns == docs.columns


@pytest.mark.parametrize("word, plain", [("1d10t", "idiot"), ("s.t.u.p.i.d", "stupid"), ("stuuuupid", "stupid"), ("", "")])
def test_restored_spelling(spark, word, plain):
    corpus = spark.createDataFrame([("the idiom is a stupid idiot of the studio",)] * 5, "text string")
    assert toxicity.restore(word, toxicity.letter_model(corpus).tolist()) == plain


@pytest.fixture(scope="module")
def spelling(spark):
    corpus = spark.createDataFrame([("you are a good man but the idiom of a stupid idiot is that they hate the ass of the studio and see all",)] * 5, "text string")
    return toxicity.WordCells((toxicity.letter_model(corpus), toxicity.word_model(corpus)))


def holds(spelling, text, word):
    """Whether the cells of the second of two texts include those of the plain word."""
    import pyarrow as pa

    doc, cell = spelling(pa.array(["x y", text]))
    return set(spelling(pa.array([word]))[1]) <= set(cell[doc == 1])


# Made-up insults in disguised spelling.
@pytest.mark.parametrize(
    "text, word",
    [
        ("you are a s t u p i d man", "stupid"), ("y o u i d i o t", "idiot"), ("s t u p i d.", "stupid"), ("st" + "u" * 60 + "pid", "stupid"),
        (" ".join("youareagoodmanbuttheyhatethestupididiotofthestudio"), "idiot"),
    ],
)
def test_words_in_spaced_or_long_runs(spelling, text, word):
    assert holds(spelling, text, word)


# Made-up insults in disguised spelling.
@pytest.mark.parametrize("text, word", [("a$$", "ass"), ("they hat3 you", "hate"), ("an a$$!", "ass"), ("stuupid", "stupid"), ("idiiot, you", "idiot")])
def test_words_disguised_at_their_end_or_by_doubled_letters(spelling, text, word):
    assert holds(spelling, text, word)


def test_copies_count_once_however_they_are_dealt(spark):
    rows = spark.createDataFrame([("you idiot", 1)] * 40 + [("a good man", 0)] * 3, "text string, toxic int")
    model = toxicity.letter_model(rows), toxicity.word_model(rows)
    one, many = (toxicity.toxic_words(rows.repartition(n), model) for n in (1, 8))
    assert (one == many).all() and one.max() == np.float32(1 / (1 + toxicity.DOUBT))


def test_toxicity_on_held_out_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")  # about 300 toxic documents to learn from
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(os.path.join(folder, "labels.parquet")).collect()}
    found = [r for r in toxicity.toxicity_scores(spark, folder).collect() if r["held_out"] and r["doc_id"] in labels]
    toxic = [r["score"] for r in found if labels[r["doc_id"]]]
    clean = [r["score"] for r in found if not labels[r["doc_id"]]]
    assert np.mean([a > b for a in toxic for b in clean]) > 0.95


def test_main_text():
    page = (
        '<html><head><title>t</title></head><body><nav><a href="/">Home</a></nav><article><h1>A&amp;B</h1><p>One  two<br>three.</p>'
        '<script>var x = "</p>";</script><div class="comments"><p>Reader says no.</p></div><p>End</p></article><footer>x</footer></body></html>'
    )
    assert webtext.main_text(page) == "A&B\nOne two three.\nEnd"
    assert webtext.main_text(None) == webtext.main_text("") == ""


@pytest.mark.parametrize(
    "page",
    [
        '<body><div class="content-sidebar-wrap"><article><p>{}</p></article><aside>x</aside></div></body>',
        '<body class="a"><div class="has-sidebar"><p>{}</p></div><div class="comments"><p>No.</p></div></body>',
        '<body><form action="/"><nav><a href="/">Home</a></nav><div><p>{}</p></div></form></body>',
        "<html><head><title>t</title><script>var a = '<p>';</script><body><p>{}</p></body></html>",
    ],
)
def test_main_text_within_misleading_markup(page):
    text = "The cat and the dog of the house are as old as it is, and that is how they have been with us for years."
    assert webtext.main_text(page.format(text)) == text


def test_an_article_keeps_its_paragraphs():
    text = "The cat and the dog of the house are as old as it is, and that is how they have been with us for years."
    page = f'<article><p>{text}</p><p><a href="/x">{text}</a></p><div class="related-work"><p>{text}</p></div><div class="related-posts"><p>{text}</p></div></article>'
    assert webtext.main_text(page) == "\n".join([text] * 3)


@pytest.mark.parametrize("part", ['<a "', "<head>", "<!", "<nav>", "<a b='>", "<p", "<script", "</head", "<!--"])
def test_broken_markup_takes_linear_time(part):
    import time

    start = time.monotonic()
    webtext.main_text(part * (1_000_000 // len(part)))
    webtext.main_text(part * (300_000 // len(part)) + "</head x></nav>")
    assert time.monotonic() - start < 30


def test_comments_longer_than_the_text_are_left_out():
    text = "The cat and the dog of the house are as old as it is, and that is how they have been with us for years."
    assert webtext.main_text(f'<div><p>{text}</p></div><div class="comments"><p>{text * 3}</p></div>') == text


def test_language_from_text_and_other_evidence(spark):
    docs = spark.createDataFrame([("the cat and the dog of the house", "en"), ("der Hund und die Katze sind nicht das Haus", "de"), (None, "en"), ("x", None)], "text string, lang string")
    pages = [(i, f"http://h.de/{i}", f'<html lang="de"><p>der Hund und die Katze Nummer {i}</p>') for i in range(20)] + [(20, "http://h.de/x", '<html lang="de">'), (21, None, None)]
    found = {r["page_id"]: r["lang"] for r in language.detect_language(spark.createDataFrame(pages, "page_id bigint, url string, html string"), docs).collect()}
    assert len(found) == 22 and all(found[i] == "de" for i in range(21))


def test_declared_language_after_a_long_comment(spark):
    docs = spark.createDataFrame([("the cat and the dog of the house", "en"), ("der Hund und die Katze sind nicht das Haus", "de")], "text string, lang string")
    pages = [(i, f"http://h{i}.x/", f'<html lang="{lang}"><p>{text}</p>') for i in range(40) for lang, text in [("de", "der Hund und die Katze") if i % 2 else ("en", "the cat and the dog")]]
    pages += [(i, "http://new.x/", f'<!--{" " * 6000}--><html lang="{lang}">') for i, lang in ((40, "de"), (41, "en"))]
    found = {r["page_id"]: r["lang"] for r in language.detect_language(spark.createDataFrame(pages, "page_id bigint, url string, html string"), docs).collect()}
    assert (found[40], found[41]) == ("de", "en")


def vectors(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(300, 8))
    x[100:140] = x[0] + 0.05 * draw.normal(size=(40, 8))
    x[150] = x[151]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [None] * 8), (404, [])]
    return x, spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")


def test_linked_vectors(spark):
    x, rows = vectors(spark)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = np.arange(len(x))
    for _ in x:
        label = np.array([label[n].min() for n in near])
    found = {r["vec_id"]: r for r in vectorgraph.near_vectors(rows).collect()}
    assert [found[i]["n_links"] for i in range(300)] == (near.sum(1) - 1).tolist()
    assert [found[i]["component_id"] for i in range(300)] == label.tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(400, 405))


def test_audit_sees_small_groups_beside_a_large_one(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(240, 32))
    x[:200] = x[0] + 0.01 * draw.normal(size=(200, 32))
    x[220:] = x[200:220] + 0.01 * draw.normal(size=(20, 32))
    nodes = spark.createDataFrame([(i, 1, v.tolist()) for i, v in enumerate(x)], "node bigint, weight bigint, vector array<double>")
    whole = [(i, 199 if i < 200 else 1) for i in range(240)]
    links = lambda rows: spark.createDataFrame(rows, "node bigint, n_links bigint")
    assert vectorgraph.audit(nodes, links(whole), 0.9, 240) == 1
    assert vectorgraph.audit(nodes, links(whole[:230]), 0.9, 240) < 0.8


def test_top_products(spark):
    x = np.floor(256 * vectors(spark)[0])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, vector array<double>")
    found = innerproduct.top_products(rows, rows.where("vec_id % 50 = 0")).collect()
    for q in range(0, 300, 50):
        scores = x @ x[q]
        wanted = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        assert [r["vec_id"] for r in sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])] == wanted


def test_top_products_in_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(innerproduct, "BUCKET_ROWS", 2)
    monkeypatch.setattr(innerproduct, "BLOCK_QUERIES", 10)
    draw = np.random.default_rng(6)
    vectors = np.floor(draw.normal(size=(2000, 6)) * draw.uniform(1, 60, size=(2000, 1)))
    rows = spark.createDataFrame([(i, v.tolist(), "clash") for i, v in enumerate(vectors)], "vec_id bigint, vector array<double>, length string")
    found = innerproduct.top_products(rows.select("vec_id", "vector"), rows.where("vec_id % 50 = 0").select("vec_id", "vector"), 3).collect()
    wanted = set()
    for q in range(0, 2000, 50):
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(2000) if i != q), key=lambda i: (-scores[i], i))[:3]
        wanted |= {(q, rank + 1, i, int(scores[i])) for rank, i in enumerate(best)}
    assert {tuple(r) for r in found} == wanted


def test_top_products_of_nearly_one_hot_vectors(spark, monkeypatch):
    monkeypatch.setattr(innerproduct, "BUCKET_ROWS", 300)
    draw = np.random.default_rng(5)
    x = draw.normal(size=(1200, 16)) * draw.uniform(0, 0.2, (1200, 1))
    x[np.arange(1200), np.arange(1200) % 16] += draw.choice([-1, 1], 1200)
    x = np.floor(2560 * x / np.linalg.norm(x, axis=1, keepdims=True))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, vector array<double>")
    found = innerproduct.top_products(rows, rows.where("vec_id % 20 = 0")).toPandas().sort_values(["query_id", "rank"])
    for q, part in found.groupby("query_id"):
        scores = x @ x[q]
        assert part.vec_id.tolist() == [i for i in np.lexsort((np.arange(1200), -scores)) if i != q][:5]
    assert found.query_id.nunique() == 60


def test_coordinates_that_fit_a_cosine():
    axis = np.eye(4)[:1]
    assert innerproduct.fitting(axis[0], axis, 0.9).all() and innerproduct.fitting(-axis[0], -axis, 0.9).all()
    assert not innerproduct.fitting(axis[0], np.array([[0.8, 0.6, 0, 0]]), 0.9).any()


@pytest.mark.parametrize(
    "operator",
    [
        lambda d: packing.pack_documents(d, TOKENIZER), repeats.remove_repeats, simhash.near_duplicates, simhash.keep_one_of_each, lines.remove_similar_lines,
        mixing.mix, mixing.mix_documents, lambda d: toxicity.drop_toxic(d, d.selectExpr("doc_id", "1 AS toxic")),
    ],
)
def test_empty_tables(docs, operator):
    assert operator(docs.limit(0)).count() == 0
