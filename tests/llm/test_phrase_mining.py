"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from stratal.llm import phrase_mining
from stratal.llm.phrase_mining import frequent_phrases, mine_phrases


def plain_counts(rows, max_words):
    counts = defaultdict(Counter)
    for text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            if words:
                counts[lang][""] += len(words)
            for size in range(1, max_words + 1):
                counts[lang].update(" ".join(words[i:i + size]) for i in range(len(words) - size + 1))
    return counts


def plain_phrases(rows, threshold, top, absorbed=80):
    out = []
    for lang, f in plain_counts(rows, 4).items():
        candidates = {p: a for p, a in f.items() if " " in p and a >= threshold}
        scored = []
        for phrase, a in candidates.items():
            if any(f" {phrase} " in f" {q} " and q != phrase and 100 * b >= absorbed * a for q, b in candidates.items()):
                continue
            words = phrase.split(" ")
            cuts = [(" ".join(words[:k]), " ".join(words[k:])) for k in range(1, len(words))]
            score, _, left, right = min((2000000 * a // (f[x] + f[y]), k, f[x], f[y]) for k, (x, y) in enumerate(cuts))
            scored.append((-score, -a, phrase.encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, f[""], -score))
    return sorted(out)


def made_up_rows():
    rng = random.Random(9)
    lexicon = ["ore", "Tin", "zinc", "É t", "漢字", "of", "the", "lead,", "iron.", "gold\n", "new", "york", "city", "hall"]
    rows = []
    for k in range(300):
        words = rng.choices(lexicon, [1 + i % 5 for i in range(len(lexicon))], k=rng.randint(0, 80))
        words[5:5] = rng.choice([[], ["New", "York", "City"], ["New", "York", "City", "Hall"], ["so", "so", "so"]])
        rows.append((rng.choice([" ", "  ", "\t"]).join(words), rng.choice(["en", "de", None, "und"])))
    return rows + rows[:30] + [(None, "en"), ("", None), (" \n ", "xx"), ("rare words here", "fr"), ("a b c d e f " * 4000, "en")]


def test_collocations_equal_a_plain_count(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    counted = {(r.lang, r.phrase): r.n for r in frequent_phrases(docs, 30).collect()}
    want = {(lang, p): n for lang, f in plain_counts(rows, 4).items() for p, n in f.items() if n >= 30 or not p}
    assert counted == want
    for top in (2000, 3):
        assert sorted(tuple(r) for r in mine_phrases(docs, 30, top=top).collect()) == plain_phrases(rows, 30, top)


def test_the_table_of_frequent_phrases_keeps_free_slots(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(2)
    used, scan = [], phrase_mining._scan

    def watched(step, shards, max_words, table):
        used.append(1 - table.count(phrase_mining.NEVER) / len(table))
        return scan(step, shards, max_words, table)

    monkeypatch.setattr(phrase_mining, "_scan", watched)
    monkeypatch.setattr(phrase_mining, "SMALLEST_TABLE", 4)
    counted = {(r.lang, r.phrase): r.n for r in frequent_phrases(docs, 30).collect()}
    assert counted == {(lang, p): n for lang, f in plain_counts(rows, 4).items() for p, n in f.items() if n >= 30 or not p}
    assert 0 < max(used) < 0.25


def test_tables_without_phrases_give_none(spark):
    docs = spark.createDataFrame([(None, None), ("", "en"), ("one", "en")], "text string, lang string")
    assert mine_phrases(docs).count() == 0 and mine_phrases(docs.limit(0)).count() == 0
