"""Corpus operators against brute force, round trips and rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
import time

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from stratal.llm import (embedding_dedup, html_extract, language_id, line_dedup, piece_codec, quality_rules, queries, secret_scan,
                         simhash_dedup, source_mix, token_counts)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " \n\t ", "one", "ein  zwei\ndrei", "a" * 3000, "\x00 é́ 漢字 🤷🏽 ▁", "x y z " * 4000]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, blank and very long texts, null keys, repeated rows, and a column that clashes with results."""
    rows = [(i, t, None if i % 3 else "en", None if i % 2 else "s", len(t or "")) for i, t in enumerate(ODD_TEXTS)]
    rows += rows[:2] + [(None, "no id", "en", "s", 5)]
    names = ["component_id", "spans", "n_tokens", "id", "kept", "repetition", "removed_lines", "line", "grp"]
    return spark.createDataFrame(rows, DOCS).withColumns({n: F.lit(1) for n in names})


@pytest.fixture(scope="module")
def model():
    return piece_codec.read_model()


def words(rng, n):
    return " ".join(rng.choice(["ore", "tin", "zinc", "lead", "iron", "gold"]) + str(rng.randint(0, 40)) for _ in range(n))


def test_encoding_equals_the_library_and_decodes_back(model):
    codec, library = piece_codec.PieceCodec.load(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(5)
    parts = ["a", "the", "ing", " ", "   ", "\n", "\t", "É", "100", "====", "漢", "🤷", "▁", "://", "..."]
    texts = [t for t in ODD_TEXTS if t] + ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(3000)]
    for text in texts:
        ids = np.frombuffer(codec.encode(text), np.int32).tolist()
        assert ids == library.encode(text) and codec.decode(ids) == library.decode(ids)


def test_every_operator_takes_odd_and_empty_tables(spark, odd_docs, model):
    operators = {
        "encode": lambda d: piece_codec.encode_texts(d, model, decode=True),
        "decode": lambda d: piece_codec.decode_tokens(piece_codec.encode_texts(d, model), model),
        "secrets": secret_scan.scan_secrets,
        "languages": lambda d: language_id.identify_language(d, language_id.learn_languages(d)),
        "tokens": lambda d: token_counts.count_tokens(d, {"▁": -1.0, "o": -2.0}),
        "lines": line_dedup.remove_boilerplate, "quality": quality_rules.judge_quality, "simhash": simhash_dedup.near_duplicates}
    for name, operator in operators.items():
        assert operator(odd_docs).count() == odd_docs.count(), name
        assert operator(odd_docs.limit(0)).count() == 0, name
    mixed = source_mix.mix_sources(odd_docs)
    assert "repetition_" in mixed.columns and mixed.count() >= 0 and source_mix.mix_sources(odd_docs.limit(0)).count() == 0


def test_secret_spans_and_links():
    key = "aB3" * 13 + "Z"  # made up for the test, like all credentials here
    name = "AKIA" + "Q7" * 8
    near = f"{name} then {key} at https://store.example.com/x"
    assert [k for k, _, _ in secret_scan.find_spans(near)] == ["access", "key", "endpoint"]
    assert secret_scan.find_spans(f"{key} at https://store.example.com/x") == []
    assert [k for k, _, _ in secret_scan.find_spans(f"{name}\n\n{key}")] == ["access"]
    assert [k for k, _, _ in secret_scan.find_spans(name + " " * 400 + key)] == ["access", "key"]
    assert secret_scan.find_spans("é Pass PASSWORD : 'abc123' token=abc " + "0f" * 12) == [("assign", 7, 25), ("hex", 37, 61)]


def test_secrets_of_environment_files_are_linked():
    key, name = "aB3" * 13 + "Z", "AKIA" + "Q7" * 8  # made up for the test
    text = f"AWS_ACCESS_KEY_ID={name}\nAWS_SECRET_ACCESS_KEY={key}\n"
    assert [(k, text[s:e]) for k, s, e in secret_scan.find_spans(text)] == [("access", name), ("key", key)]
    text = "DB_USER=miner\nDB_PASSWORD=made-up-1\nDB_URL=postgres://db.example.com/ore\n"
    assert [k for k, _, _ in secret_scan.find_spans(text)] == ["user", "assign", "endpoint"]


def test_long_runs_are_scanned_in_linear_time():
    for run in ("a-", "ab.cd", "a+", "secret ", "AKIA", "user=", "x://"):
        text = "user=miner password=made-up-1 db.example.com:5432 " + run * (1_000_000 // len(run))  # made up for the test
        start = time.process_time()
        kinds = {k for k, _, _ in secret_scan.find_spans(text)}
        assert {"user", "assign", "endpoint"} <= kinds and time.process_time() - start < 5, run


def test_token_counts_equal_plain_dynamic_programming():
    rng = random.Random(1)
    scores = {"".join(rng.choices("abc", k=rng.randint(1, 4))): -rng.random() * 9 for _ in range(30)}
    distinct = sorted({"".join(rng.choices("abcdé", k=rng.randint(1, 12))) for _ in range(500)})

    def plain(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            width = len(word[end - 1].encode())
            options = [(best[end - 1][0] - 20 * width, 0, best[end - 1][1] + width)]
            options += [(best[s][0] + scores[word[s:end]], end - s, best[s][1] + 1) for s in range(end) if word[s:end] in scores]
            top = max(options, key=lambda o: (o[0], o[1]))
            best.append((top[0], top[2]))
        return best[-1][1]

    matcher = token_counts.piece_matcher(scores)
    assert token_counts.count_words(distinct, matcher, 4, -20.0) == [plain(w) for w in distinct]


def test_language_accuracy_on_held_out_rows(spark, data_root):
    found = queries.document_languages(spark, os.path.join(data_root, "sf0.1")).where("held_out")
    docs = queries.documents(spark, os.path.join(data_root, "sf0.1")).where("lang is not null")
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.95


def test_languages_with_little_sample_text_do_not_blur_the_others(spark, data_root):
    docs = queries.documents(spark, os.path.join(data_root, "sf0.01")).where("lang is not null").select("doc_id", "text", "lang")
    rng = random.Random(7)
    syllables = ["ka", "lo", "mi", "nu", "re", "to", "sha", "vi", "zu", "pe"]  # a language made up for the test
    lexicon = ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(150)]
    made = [(-i, " ".join(rng.choices(lexicon, k=150)), "made-up") for i in range(1, 61)]
    extra = spark.createDataFrame([*made[:20], (-100, "a single short row of its own", "rare")], docs.schema)
    known = language_id.learn_languages(docs.where("doc_id % 4 <> 2").unionByName(extra))
    assert len(known["rare"]) < 40 and len(known["made-up"]) < min(len(known[k]) for k in known if k not in ("rare", "made-up")) / 2
    tested = docs.where("doc_id % 4 = 2").unionByName(spark.createDataFrame(made[20:], docs.schema))
    found = language_id.identify_language(tested, known).join(tested.withColumnRenamed("lang", "label"), "doc_id")
    right = {r.label: r.share for r in found.groupBy("label").agg(F.avg((F.col("lang") == F.col("label")).cast("int")).alias("share")).collect()}
    assert min(right.values()) > 0.9, right


def test_fingerprint_groups_equal_all_pairs(spark):
    rng = random.Random(2)
    base = [words(rng, 300) for _ in range(20)]
    texts = base + [b + " " + words(rng, 1) for b in base] + base[:5] + ["", None]
    docs = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in simhash_dedup.near_duplicates(docs).collect()}
    prints = [simhash_dedup.fingerprint(t or "") for t in texts]
    label = list(range(len(texts)))
    for _ in label:
        label = [min(label[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    assert got == {i + 1: label[i] + 1 for i in range(len(texts))}


def test_fingerprint_groups_take_ids_of_any_type(spark):
    docs = spark.createDataFrame([("b", "ore and tin"), ("a", "ore and tin"), ("c", "lead or zinc"), (None, "ore and tin")], "doc_id string, text string")
    assert sorted((r.doc_id or "", r.component_id) for r in simhash_dedup.near_duplicates(docs).collect()) == [("", "a"), ("a", "a"), ("b", "a"), ("c", "c")]


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = np.repeat(rng.normal(size=(30, 16)), 8, axis=0)
    vectors = [v.tolist() for v in centres + rng.normal(size=centres.shape) * 0.08]
    vectors += [vectors[0], [2 * x for x in vectors[0]], None, [], [0.0] * 16, [math.nan] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 0.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    sound = np.array(vectors[:242])
    sound /= np.linalg.norm(sound, axis=1, keepdims=True)
    linked = sound @ sound.T >= 0.9
    label = np.arange(len(sound))
    for _ in range(50):
        label = np.array([label[row].min() for row in linked])
    want = {i: (int(linked[i].sum()) - 1, int(label[i])) for i in range(len(sound))} | {i: (0, i) for i in range(242, len(vectors))}
    missed = sum(want[i][0] for i in want) - sum(got[i][0] for i in got)
    assert missed == 0 and got == want


def test_boilerplate_lines_go_from_all_but_one(spark):
    rows = [(i, f"own {i}\nshared notice\n\nrare", None, f"s{i}", 0) for i in range(12)] + [(99, None, None, None, 0)]
    got = {r.doc_id: (r.text, r.removed_lines) for r in
           line_dedup.remove_boilerplate(spark.createDataFrame(rows, DOCS), min_sites=12).collect()}
    assert got[0] == (rows[0][1], 0) and got[99] == (None, 0)
    assert all(got[i] == (f"own {i}\n", 2) for i in range(1, 12))
    assert line_dedup.remove_boilerplate(spark.createDataFrame(rows, DOCS), min_sites=13).where("removed_lines > 0").count() == 0


def test_mixture_meets_weights_and_repeats_itself(spark):
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 > 0, "big").alias("source"))
    weights = spark.createDataFrame([("big", 1.0), (None, 1.0)], "source string, weight double")
    mixed = source_mix.mix_sources(docs, weights)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(counts[s] - 10000) < 400 for s in counts)
    none = mixed.where("source is null").groupBy("doc_id").count().agg(F.variance("count"), F.count("*")).first()
    assert 4 < none[0] < 6 and none[1] > 1950  # a Poisson mean of 5 gives a variance of about 5
    assert mixed.exceptAll(source_mix.mix_sources(docs, weights)).count() == 0


def test_rows_without_an_id_are_drawn_one_by_one(spark):
    docs = spark.range(2000).select(F.lit(None).cast("long").alias("doc_id"), F.col("id").cast("string").alias("text"), F.lit("s").alias("source"))
    counts = source_mix.mix_sources(docs).groupBy("text").count()
    assert 1150 < counts.count() < 1380 and counts.where("count > 1").count() > 400  # a Poisson mean of 1 leaves out 37 %


def test_quality_counts_and_outliers(spark):
    rng = random.Random(4)
    texts = [words(rng, 120) for _ in range(400)] + [" ".join(w + "###%%%" for w in words(rng, 120).split()), "a b c a b c\nx\nx", "one two"]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    assert sum(not got[i].kept for i in range(400)) == 0
    assert not got[400].kept and not got[400].base_failed
    assert [got[401][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [8, 8, 0, 1, 6]
    assert got[402].base_failed and not got[402].kept


def test_small_groups_are_judged_by_their_own_language(spark):
    rng = random.Random(8)
    # Made-up languages: the small one has long words and many capitals.
    small = [" ".join(w.title() * 3 for w in words(rng, 120).split()) for _ in range(61)]
    junk = " ".join(w + "###%%%" for w in small[60].split())
    rows = [(i, words(rng, 120), "main", "s", 0) for i in range(600)]
    rows += [(1000 + i, t, "small", f"s{i % 4}", 0) for i, t in enumerate(small[:60])] + [(2000, junk, "small", "s1", 0)]
    got = {r.doc_id: r for r in quality_rules.judge_quality(spark.createDataFrame(rows, DOCS)).collect()}
    assert not [i for i, r in got.items() if i < 2000 and not r.kept]
    assert not got[2000].kept and not got[2000].base_failed


def test_article_text_from_wrappers(spark):
    def page(k, body):
        return (f"<html><head><title>t</title><script>'</p>'</script></head><body><div class='cookie-notice'>Accept</div><nav><a>Home</a></nav>"
                f"{body}<aside>More</aside><form>Search</form><footer>&copy; {k}</footer></body></html>")
    marked = [(k, "https://a.example/x", page(k, f"<article><h1>News &amp; {k}</h1>" + "".join(f"<p>Line <b>{i}</b>\n of {k}." for i in range(k + 1))
                                             + "<div id=comments>First!</div></article>")) for k in range(4)]
    plain = [(k, "https://b.example/x", page(k, f"<div class=body><p>Story number {k} is long enough to be the text.</p></div>")) for k in range(4, 8)]
    rows = marked + plain + [(8, None, None), (9, None, ""), (10, "nonsense", "only <i>text</i>")]
    got = {r.page_id: r.text for r in html_extract.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "News & 1 Line 0 of 1. Line 1 of 1."
    assert got[5] == "Story number 5 is long enough to be the text."
    assert (got[8], got[9], got[10]) == ("", "", "only text")


def test_elements_that_hold_the_article_are_read_whatever_their_names():
    def text(page):
        tree = html_extract.parse(page)
        return html_extract.article_text(tree, html_extract.article_paths(html_extract.wrapper_of(tree)))

    story = ("<div class='post-header'><h1>Ore</h1></div><p>Tin and zinc.</p><h2 id='related-work'>Related work</h2><p>Lead.</p>"
             "<div class='related-posts'>More</div>")
    want = "Ore Tin and zinc. Related work Lead."
    for body in ("single-post right-sidebar", "no-sidebar"):
        for start, end in (("<article class='post has-comments'>", "</article>"), ("<main class='with-banner'>", "</main>"),
                           ("<div class='text'>", "</div>"), ("<div class='no-sidebar'>", "</div>"), ("", ""),
                           ("<div class='content-sidebar-wrap'><article>", "</article></div>"),
                           ("<form id='page'><div class='sidebar'><main>", "</main></div></form>")):
            page = (f"<html class='no-banner'><body class='{body}'><div class='main-menu'>Home</div>{start}{story}{end}"
                    "<div class='comments-area'><article class='comment-body'>First!</article></div><div class='site-footer'>Us</div></body></html>")
            if start:
                assert text(page) == want, page
            else:
                assert "Tin and zinc. Related work Lead." in text(page) and "Home" not in text(page) and "First" not in text(page)


def test_deep_nesting_and_inline_elements():
    def text(page):
        tree = html_extract.parse(page)
        return html_extract.article_text(tree, html_extract.article_paths(html_extract.wrapper_of(tree)))

    deep = "<article>" + "<div>" * 5000 + "Ore<div>and</div>tin" + "</div>" * 5000 + "<p>Zinc.</p></article>"
    assert text(deep) == "Ore and tin Zinc."
    assert text("<article>" + "<div><span>ore" * 20000 + "</article>").count("ore") == 20000
    assert text("<article><p>Tin <span class='ad'>Buy <span>now</span> cheap ore</span>and <b>zi<i>nc</i></b>.<p>Lead</article>") == "Tin and zinc. Lead"


def test_repeated_blocks_that_differ_late_are_slots():
    same = "The same long opening of every paragraph. " * 6
    blocks = "".join(f"<p>{same}{k}</p>" for k in range(4))
    page = f"<body><div class=text>{blocks}</div><div class=note>Written by the editors of this page.</div></body>"
    assert html_extract.article_paths(html_extract.wrapper_of(html_extract.parse(page))) == ["/body/div.text"]


def test_pipeline_keeps_the_document_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = queries.documents(spark, folder)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert corpus_pipeline.run(spark, folder).where("size(token_ids) > 0").count() > 50


def test_pipeline_stages_judge_repeated_ids_row_by_row(spark):
    rng = random.Random(6)
    texts = [words(rng, 200) for _ in range(4)]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[0]), (3, texts[1]), (3, "too short"), (4, texts[2]), (4, texts[3]),
            (None, "too short"), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], DOCS)
    good = corpus_pipeline.reject_low_quality(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in good.collect()) == sorted(r for r in rows if len(r[1] or "") > 20)
    assert good.where("doc_id = 4").count() == 2
    good = good.unionByName(docs.where("doc_id = 1").withColumn("doc_id", F.lit(4).cast("long")))
    first = corpus_pipeline.drop_near_duplicates(spark, good, "")
    assert sorted((r.doc_id, r.text) for r in first.collect()) == sorted([(1, texts[0]), (3, texts[1]), (4, texts[2]), (4, texts[3])])
