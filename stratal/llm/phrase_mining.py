"""Word collocations by dynamic itemset counting.

The texts are dealt to a few shards that are scanned in turn, round after round.  Single words are counted from the first
scan on.  A longer phrase joins the count as soon as both phrases that it has without its last and without its first word have
reached the threshold, in the middle of a round if need be, and leaves it after one full round.  By then it has
been counted in every shard exactly once, so its count is exact.

Which phrases reached the threshold, and in which scan, is kept in a table that every task reads: a phrase's hash
chooses a slot, and a slot keeps the first scan written to it.  Phrases that share a slot may join early, which costs time but
changes no count.  The table grows with the number of frequent phrases, up to a fixed size, so that most slots stay free.
No list of candidates is ever built or broadcast.

Words and their places are found by numpy over slices of text, and Spark adds up what the slices return.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratal.llm.common import text_slices
from stratal.session import scratch_dir

SHARDS = 2
# Bits of a slot number, of which the table of frequent phrases uses the first ones: it has one byte for each slot.
SLOT_BITS = 28
SMALLEST_TABLE, LARGEST_TABLE = 22, 26
# Slots for each frequent phrase.
ROOM = 16
NEVER = 255
COUNTS = "lang string, phrase string, slot int, start int, n long"
# Upper-case letters, blanks between words, and characters that end a piece.
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = 1
KIND[list(b".,;:!?\n\v\f\r")] = 2
MIX = np.uint64(0x9E3779B97F4A7C15)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return ((hashes ^ hashes >> np.uint64(29)) * MIX >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """(code of each word, the distinct words, piece of each word, text of each word), ASCII letters in lower case."""
    texts = pc.fill_null(texts, "")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    # A line feed after each text ends its last piece.
    data = np.frombuffer("\n".join([*texts.to_pylist(), ""]).encode(), np.uint8)
    data = data | ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    kind = KIND[data]
    inside = kind == 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    edges = np.insert(edges, 0, 0) if inside[0] else edges
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside])).dictionary_encode()
    return (words.indices.to_numpy(), words.dictionary, np.cumsum(kind == 2)[starts],
            np.searchsorted(np.cumsum(sizes + 1), starts, side="right"))


def _hashes(strings: pa.StringArray) -> np.ndarray:
    """A 64-bit hash of each string, read from the array's buffer."""
    ends = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset:strings.offset + len(strings) + 1].tolist()
    data = (strings.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
    return np.array([xxhash.xxh64_intdigest(data[a:b]) for a, b in zip(ends, ends[1:])], np.uint64)


def _counted(codes: np.ndarray, at: np.ndarray, hashes: np.ndarray, group: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(a place of each distinct phrase, its number of occurrences) for phrases of ``size`` words at the given places."""
    while len(at):
        first, same, counts = np.unique(hashes[at], return_index=True, return_inverse=True, return_counts=True)[1:]
        chosen = at[first]
        # Phrases of equal hash are told apart by their words.
        other = group[at] != group[chosen][same]
        for k in range(size):
            other |= codes[at + k] != codes[chosen + k][same]
        if other.any():
            counts = counts - np.bincount(same[other], minlength=len(counts))
        yield chosen, counts
        at = at[other]


def _scan(step: int, shards: int, max_words: int, table: bytes):
    """Counts of the phrases that take part in scan ``step``, as rows of ``COUNTS``; the empty phrase counts all words."""
    reached = np.frombuffer(table, np.uint8)
    unused = SLOT_BITS + 1 - len(table).bit_length()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            codes, words, piece, text = _words(batch.column("text"))
            langs = batch.column("lang").dictionary_encode()
            lang = langs.indices.to_numpy()[text]
            salt = _hashes(langs.dictionary)
            single = _hashes(words)[codes]
            columns = []

            def add(chosen: np.ndarray, counts: np.ndarray, phrases: pa.Array, slots: np.ndarray, starts: np.ndarray) -> None:
                columns.append(pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(lang[chosen])), phrases, pa.array(slots.astype(np.int32)),
                     pa.array(starts.astype(np.int32)), pa.array(counts.astype(np.int64))], ["lang", "phrase", "slot", "start", "n"]))

            hashes = single + salt[lang] if len(codes) else single
            if step < shards and len(codes):
                total = np.bincount(lang)
                first = np.unique(lang, return_index=True)[1]
                add(first, total[lang[first]], pa.array([""] * len(first)), np.zeros(len(first)), np.zeros(len(first)))
            for size in range(1, max_words + 1):
                if size == 1:
                    at = np.arange(len(codes) if step < shards else 0)
                    start = np.zeros(len(at))
                else:
                    # A phrase starts in the scan after the one in which the later of its two parts reached the threshold.
                    scans = reached[_slots(hashes) >> unused]
                    later = np.maximum(scans[:-1], scans[1:])
                    hashes = hashes[:-1] * MIX + single[size - 1:]
                    running = (later < step) & (later >= max(step - shards, 0)) & (piece[:len(hashes)] == piece[size - 1:])
                    at = np.flatnonzero(running)
                    start = later + 1.0
                for chosen, counts in _counted(codes, at, hashes, lang, size):
                    parts = [words.take(pa.array(codes[chosen + k])) for k in range(size)]
                    add(chosen, counts, pc.binary_join_element_wise(*parts, " "), _slots(hashes[chosen]), start[chosen])
                if len(hashes) < 2:
                    break
            yield from columns
    return scan


def frequent_phrases(docs: DataFrame, threshold: int = 30, max_words: int = 4, lang_col: str = "lang", text_col: str = "text",
                     shards: int = SHARDS) -> DataFrame:
    """(lang, phrase, n) of every phrase of up to ``max_words`` words that occurs ``threshold`` times or more in its language.

    The empty phrase stands for all words of a language.  A null language is ``und``; null and empty texts hold no phrase.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "phrases")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    text = docs[text_col].cast("string")
    rows = docs.select(F.coalesce(docs[lang_col].cast("string"), F.lit("und")).alias("lang"), text.alias("text")).where("text <> ''")
    rows.withColumn("shard", F.pmod(F.xxhash64("text"), F.lit(shards))).write.partitionBy("shard").parquet(f"{folder}/texts")
    texts = spark.read.schema("lang string, text string, shard int").parquet(f"{folder}/texts")

    bits, total = SMALLEST_TABLE, 0
    reached = np.full(1 << bits, NEVER, np.uint8)
    found: list[DataFrame] = []
    running, last = None, -1
    for step in count():
        scanned = texts.where(F.col("shard") == step % shards).select("lang", "text").mapInArrow(
            _scan(step, shards, max_words, reached.tobytes()), COUNTS)
        both = scanned if running is None else scanned.unionByName(running)
        summed = both.groupBy("lang", "phrase").agg(F.min("slot").alias("slot"), F.min("start").alias("start"), F.sum("n").alias("n"))
        over = F.col("start") + shards - 1 <= step
        enough = (F.col("n") >= threshold) | (F.col("phrase") == "")
        # Phrases that a full round has shown to be rare are not kept.
        counts = stored(summed.where(enough | ~over), f"scan-{step}")
        frequent = stored(counts.where(enough), f"frequent-{step}")
        phrases = frequent.where("phrase <> ''")
        total += phrases.count()
        wider = min(max(bits, (total * ROOM).bit_length()), LARGEST_TABLE) - bits
        if wider > 0:
            reached, bits = np.repeat(reached, 1 << wider), bits + wider
        # At most one row per slot of the table comes back.
        slot = F.shiftright("slot", SLOT_BITS - bits).alias("slot")
        new = phrases.select(slot).distinct().toArrow().column("slot").to_numpy()
        new = new[reached[new] == NEVER]
        if len(new):
            reached[new], last = step, step
        found.append(frequent.where(over).select("lang", "phrase", "n"))
        running = counts.where(~over)
        if step >= last + shards:
            return stored(reduce(DataFrame.unionByName, found), "frequent")


def _joined(words: Column, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def mine_phrases(docs: DataFrame, threshold: int = 30, max_words: int = 4, top: int = 2000, absorbed: int = 80,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` collocations of every language: (lang, rank, phrase, a, l, r, n, score).

    ``a`` counts a phrase, ``l`` and ``r`` its two parts at the cut where they hold together least, ``n`` the words of the
    language, and the score is 2,000,000 a / (l + r), rounded down.  A phrase is left out if ``absorbed`` percent or more of
    its occurrences lie in one longer phrase.  Repeated rows count each time; without phrases the result is empty.
    """
    frequent = frequent_phrases(docs, threshold, max_words, lang_col, text_col)
    words = F.split("phrase", " ")
    phrases = frequent.where("phrase like '% %'").select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))
    size = F.size("words")
    cut = F.col("k")
    cuts = (phrases.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", _joined(F.col("words"), F.lit(1), cut).alias("left"),
                    _joined(F.col("words"), cut + 1, size - cut).alias("right")))
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    exact = "decimal(38,0)"
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")
    weakest = (cuts.withColumn("score", score).groupBy("lang", "phrase")
               .agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda w: F.transform(
        F.sequence(F.lit(1), size - w + 1), lambda at: _joined(F.col("words"), at, w))))
    longer = (phrases.where(size > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    inside = F.col("longer").cast(exact) * 100 >= F.col("a").cast(exact) * absorbed
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(inside, F.lit(False)))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = frequent.where("phrase = ''").select("lang", F.col("n").alias("total"))
    return (kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"))
