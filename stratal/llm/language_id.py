"""Language identification by compression.

A text compresses best after text of its own language.  For each language, a bounded
sample of labelled documents becomes a zstandard raw-content dictionary.  A text
is encoded with every dictionary, and the language that gives the smallest
result is chosen.  A narrow margin over the second smallest marks the choice as rejected.

A longer dictionary helps any text more.  So well-sampled languages get dictionaries of one common size, and a language with
less sample text is compared with the best of them at its own, shorter size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratal.llm.common import text_slices

UNDETERMINED = "und"
# Characters encoded at a time, so that the dictionary serves every part of a long text.
PART_CHARS = 4000
# Pieces of a long dictionary that a shorter one must win against, so that a lucky choice of documents does not decide.
CUTS = 4
SHORT_MARGIN = 0.05
# Short matches tell languages apart, and the window must span a whole dictionary.
SETTINGS = {"window_log": 20, "hash_log": 17, "chain_log": 17, "search_log": 4, "min_match": 4, "target_length": 16,
            "strategy": zstandard.STRATEGY_GREEDY, "write_content_size": False, "write_dict_id": False}


def learn_languages(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id",
                    docs_per_language: int = 400, chars_per_doc: int = 1000) -> dict[str, bytes]:
    """Dictionary content by language, from a sample bounded by the two documented limits.

    About ``docs_per_language`` rows of each language are drawn by a hash of their id, and
    ``chars_per_doc`` characters from the middle of each are kept.  Rows without a language or text
    teach nothing.  The number of languages is that of the label column and must be small.  Languages with at least half
    as much sample text as the largest get equal sizes; the others keep all they have.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
                           F.xxhash64(F.col(id_col), F.lit("language sample")).alias("draw"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(min(1.0, docs_per_language / n))) for lang, n in sizes.items()])
    middle = F.greatest(F.lit(1), ((F.length("text") - chars_per_doc) / 2).cast("int"))
    drawn = (rows.where(F.shiftrightunsigned("draw", 11) * F.lit(2.0 ** -53) < share)
             .select("lang", "draw", F.lower(F.substring("text", middle, F.lit(chars_per_doc))).alias("part")).collect())
    parts: dict[str, list[str]] = {}
    for row in sorted(drawn, key=lambda r: (r["draw"], r["part"])):
        parts.setdefault(row["lang"], []).append(row["part"])
    samples = {lang: "\n".join(p) for lang, p in sorted(parts.items())}
    most = max(map(len, samples.values()))
    size = min(len(s.encode()) for s in samples.values() if 2 * len(s) >= most)
    return {lang: s.encode()[:max(size, 8)] for lang, s in samples.items()}


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text",
                      min_margin: float = 0.02) -> DataFrame:
    """(id, lang, score, rejected) for every row.

    ``score`` is the relative margin of the smallest encoding over the second smallest, from 0 to 1.
    ``rejected`` marks margins under ``min_margin``.  A language with a shorter dictionary than others is chosen over them only if it
    wins by ``SHORT_MARGIN`` against pieces of the best of them of its own size.  A text that is null or has no letter, and
    every text if nothing was learned, is ``und`` with score 0 and rejected.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settings = zstandard.ZstdCompressionParameters(**SETTINGS)
        names = list(dictionaries)
        full = max(map(len, dictionaries.values()), default=0)
        short = [name for name in names if len(dictionaries[name]) < full]

        @cache
        def encoder(name: str, start: int, size: int) -> zstandard.ZstdCompressor:
            known = zstandard.ZstdCompressionDict(dictionaries[name][start:start + size], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=settings)
            return zstandard.ZstdCompressor(dict_data=known, compression_params=settings)

        def encoded(parts: list[bytes], name: str, start: int = 0, size: int = full) -> int:
            compress = encoder(name, start, size).compress
            return sum(len(compress(p)) for p in parts)

        def choose(text: str | None) -> tuple[str, float, bool]:
            if not text or not names or not any(map(str.isalpha, text)):
                return UNDETERMINED, 0.0, True
            folded = text.lower()
            parts = [folded[k:k + PART_CHARS].encode() for k in range(0, len(folded), PART_CHARS)]
            results = {name: encoded(parts, name) for name in names}
            if short:
                least, best = min((results[name], name) for name in names if name not in short)
                for name in short:
                    size = len(dictionaries[name])
                    ratio = results[name] / min(encoded(parts, best, k * (full - size) // (CUTS - 1), size) for k in range(CUTS))
                    # What a dictionary of full size would give, as far as the shorter one shows.
                    results[name] = least * ratio if ratio <= 1 - SHORT_MARGIN else max(results[name], least + 1)
            sizes = sorted((size, name) for name, size in results.items())
            margin = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
            return sizes[0][1], margin, margin < min_margin

        for batch in text_slices(batches, "text"):
            chosen = list(map(choose, batch.column("text").to_pylist()))
            langs, scores, rejected = zip(*chosen)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                ["id", "lang", "score", "rejected"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("rejected", T.BooleanType())])
    return rows.mapInArrow(identify, schema).withColumnRenamed("id", id_col)
