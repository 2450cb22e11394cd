"""Quality rules: fixed limits first, then robust multivariate outliers per language and source.

``text_measures`` counts words, symbols and repetition in every text.  Texts that pass the fixed limits
are described by a short vector of transformed ratios.  For each language and source, the minimum
covariance determinant estimate finds the centre and spread of the densest ``CORE`` of these
vectors, which outliers cannot pull.  The fewer texts a group has, the more its estimate leans on that of its language, and a
rare language's on that of all texts.  A text whose Mahalanobis distance from its group's centre
exceeds the cutoff is rejected.

The estimate starts at medians and takes concentration steps.  Each step is one aggregation over
the narrow table of vectors: it sums moments by group and distance bin, so the core is
cut from a bounded number of bins per group and no group is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratal.llm.common import broadcast_below, materialized, text_slices

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_punct")
MIN_WORDS = 50
# Share of a group's vectors that the estimate rests on.
CORE = 0.75
STEPS = 4
# Numbers of texts at which a group's own estimate weighs as much as the wider one that it leans on.  A language's centre
# needs few texts, and that of all texts says little about it; a spread needs many.
GROUP_TEXTS = 100
LANGUAGE_CENTRE_TEXTS = 5
# The least spread that each feature is taken to have, in its own unit; smaller ones would make trifles outliers.
FLOORS = {"word_length": 0.06, "symbols": 0.01, "uppercase": 0.03, "punctuation": 0.03, "repeats": 0.1, "dup_lines": 0.15}
FEATURES = tuple(FLOORS)
# Mahalanobis distance beyond which a text is rejected.
CUTOFF = 6.0

SPACES = np.zeros(256, bool)
SPACES[[32, *range(9, 14)]] = True
STARTS = np.array([b & 0xC0 != 0x80 for b in range(256)])


def _class(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


SYMBOLS, PUNCTUATION = _class("#*$%&|<>"), _class("!?;:/\\_=+@^~[]{}()\"")


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeat_words(owner: np.ndarray, word: np.ndarray, n_texts: int) -> np.ndarray:
    """Per text, the words that lie in a three-word window found at least twice in it."""
    at = np.flatnonzero(owner[:-2] == owner[2:]) if len(owner) > 2 else np.zeros(0, np.int64)
    if not len(at):
        return np.zeros(n_texts, np.int64)
    # Number the pairs first, so that a whole window fits 64 bits however many words there are.
    pairs = np.unique(word[at] * (int(word.max()) + 1) + word[at + 1], return_inverse=True)[1]
    windows = np.unique(pairs * (int(word.max()) + 1) + word[at + 2], return_inverse=True)[1]
    key = windows * n_texts + owner[at]
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    again = at[order[np.append(same, False) | np.insert(same, 0, False)]]
    covered = np.zeros(len(owner), bool)
    for k in range(3):
        covered[again + k] = True
    return np.bincount(owner[covered], minlength=n_texts)


def _measure(text: pa.Array) -> list[np.ndarray]:
    """The counts named in ``COUNTS`` for each of the given texts."""
    text = pa.concat_arrays([pc.fill_null(text, "")])
    n = len(text)
    offsets = np.frombuffer(text.buffers()[1], np.int32)[: n + 1].astype(np.int64)
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[: offsets[-1]]
    words = pc.ascii_split_whitespace(text)
    owner, flat = pc.list_parent_indices(words).to_numpy(), words.flatten()
    real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    owner, word = owner[real], flat.dictionary_encode().indices.to_numpy()[real].astype(np.int64)

    lines = pc.split_pattern(text, "\n")
    line_owner, line = pc.list_parent_indices(lines).to_numpy(), lines.flatten()
    worded = pc.not_equal(pc.ascii_trim_whitespace(line), "").to_numpy(zero_copy_only=False)
    line_key = (line.dictionary_encode().indices.to_numpy().astype(np.int64) * n + line_owner)[worded]
    first = np.unique(line_key, return_index=True)[1]
    n_lines = np.bincount(line_owner[worded], minlength=n)

    upper = pc.utf8_length(pc.replace_substring_regex(text, r"[^\p{Lu}]+", ""))
    return [np.bincount(owner, minlength=n),
            _per_text(STARTS[data] & ~SPACES[data], offsets),
            _per_text(SYMBOLS[data], offsets),
            n_lines - np.bincount(line_owner[worded][first], minlength=n),
            _repeat_words(owner, word, n),
            upper.to_numpy(), _per_text(PUNCTUATION[data], offsets)]


def text_measures(docs: DataFrame, keys: tuple[str, ...] = ("doc_id", "lang", "source"), text_col: str = "text") -> DataFrame:
    """The key columns and the counts of every text; a null or empty text counts 0 throughout."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "_text"):
            counts = [pa.array(c.astype(np.int64)) for c in _measure(batch.column("_text"))]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keys), *counts], [*keys, *COUNTS])

    rows = docs.select(*[docs[k] for k in keys], docs[text_col].cast("string").alias("_text"))
    schema = T.StructType([*(rows.schema[k] for k in keys), *(T.StructField(c, T.LongType()) for c in COUNTS)])
    return rows.mapInArrow(measure, schema)


def _features() -> dict[str, F.Column]:
    """Ratios that do not depend on a text's length, on scales where ordinary texts spread evenly."""
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {"word_length": F.log(chars / words), "symbols": F.sqrt(F.col("n_symbols") / chars) / 4,
            "uppercase": F.sqrt(F.col("n_upper") / chars), "punctuation": F.sqrt(F.col("n_punct") / chars),
            "repeats": F.col("n_repeat_words") / words, "dup_lines": F.log1p("n_dup_lines") / F.log1p(words)}


def _distance(x: F.Column, centre: F.Column, precision: F.Column) -> F.Column:
    """Squared Mahalanobis distance."""
    p = len(FEATURES)
    d = [x[i] - centre[i] for i in range(p)]
    terms = [d[i] * d[j] * precision[i * p + j] * (1 if i == j else 2) for i in range(p) for j in range(i, p)]
    return F.greatest(F.lit(0.0), sum(terms[1:], terms[0]))


def _precision(moments: pd.Series) -> pd.Series:
    """Inverse covariance, with floors, of rows (count, sums, sums of products)."""
    p, out = len(FEATURES), []
    floor = np.diag([f * f for f in FLOORS.values()])
    for row in moments:
        row = np.asarray(row, float)
        mean = row[1:p + 1] / row[0]
        cov = np.zeros((p, p))
        cov[np.triu_indices(p)] = row[p + 1:] / row[0]
        cov = cov + np.triu(cov, 1).T - np.outer(mean, mean)
        out.append(np.linalg.inv(cov + floor).ravel())
    return pd.Series(out)


def lean_on(estimates: DataFrame, wider: DataFrame, keys: list[str], centre_texts: int) -> DataFrame:
    """``estimates`` drawn towards those of ``wider`` with the same keys, the more the fewer texts they rest on.

    Without keys, ``wider`` has one row at most.
    """
    def blend(n: pd.Series, own: pd.Series, other: pd.Series) -> pd.Series:
        p, out = len(FEATURES), []
        for count, a, b in zip(n, own, other):
            weight = count / (count + GROUP_TEXTS)
            spread = weight * np.linalg.inv(np.reshape(a, (p, p))) + (1 - weight) * np.linalg.inv(np.reshape(b, (p, p)))
            out.append(np.linalg.inv(spread).ravel())
        return pd.Series(out)

    other = wider.select(*keys, F.col("centre").alias("wide_centre"), F.col("precision").alias("wide_precision"))
    weight = F.col("n") / (F.col("n") + centre_texts)
    joined = estimates.join(broadcast_below(other, 100_000), keys) if keys else estimates.crossJoin(F.broadcast(other))
    return (joined.withColumn("centre", F.zip_with("centre", "wide_centre", lambda a, b: weight * a + (1 - weight) * b))
            .withColumn("precision", F.pandas_udf(blend, T.ArrayType(T.DoubleType()))("n", "precision", "wide_precision"))
            .drop("wide_centre", "wide_precision"))


def robust_estimates(vectors: DataFrame, groups: list[str]) -> DataFrame:
    """(groups, centre, precision): the minimum covariance determinant estimate of each group.

    ``vectors`` holds the group columns and ``x``, an array of the features.
    """
    p = len(FEATURES)
    medians = vectors.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), *[F.percentile_approx(F.col("x")[i], 0.5, 1000).alias(f"m{i}") for i in range(p)])
    start = [1 / (f * f) if i == j else 0.0 for i, f in enumerate(FLOORS.values()) for j in range(p)]
    estimate = medians.select(*groups, "n", F.array(*[F.col(f"m{i}") for i in range(p)]).alias("centre"),
                              F.array(*map(F.lit, start)).alias("precision"))
    products = [(i, j) for i in range(p) for j in range(i, p)]
    precision = F.pandas_udf(_precision, T.ArrayType(T.DoubleType()))
    for _ in range(STEPS):
        estimate = broadcast_below(estimate, 100_000)
        bins = (vectors.join(estimate, groups)
                .withColumn("bin", F.floor(F.log1p(_distance(F.col("x"), F.col("centre"), F.col("precision"))) * 32))
                .groupBy(*groups, "n", "bin")
                .agg(F.count(F.lit(1)).cast("double").alias("s0"), *[F.sum(F.col("x")[i]).alias(f"s{i + 1}") for i in range(p)],
                     *[F.sum(F.col("x")[i] * F.col("x")[j]).alias(f"s{k}") for k, (i, j) in enumerate(products, p + 1)]))
        nearer = Window.partitionBy(*groups).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
        core = (bins.withColumn("nearer", F.coalesce(F.sum("s0").over(nearer), F.lit(0.0)))
                .where(F.col("nearer") < F.col("n") * CORE))
        width = 1 + p + len(products)
        summed = core.groupBy(*groups, "n").agg(F.array(*[F.sum(f"s{k}") for k in range(width)]).alias("moments"))
        estimate = summed.select(*groups, "n", F.transform(F.slice("moments", 2, p), lambda s: s / F.col("moments")[0]).alias("centre"),
                                 precision("moments").alias("precision"))
    return estimate


def judge_quality(docs: DataFrame, id_col: str = "doc_id", lang_col: str = "lang", source_col: str = "source",
                  text_col: str = "text", cutoff: float = CUTOFF) -> DataFrame:
    """(id, counts, base_failed, distance, kept) for every row.

    ``base_failed`` marks texts of fewer than ``MIN_WORDS`` words and texts more than half of whose words repeat;
    they are not kept, take no part in the estimates, and have no distance.  A null language or source
    is a group of its own.  Repeated rows each count.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[lang_col].cast("string").alias("lang"),
                       docs[source_col].cast("string").alias("source"), docs[text_col].alias("text"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    language, group = F.to_json(F.struct("lang")), F.to_json(F.struct("lang", "source"))
    measured = materialized(text_measures(rows, ("id", "lang", "source")).select(
        "id", *COUNTS, failed.alias("base_failed"), language.alias("language"), group.alias("grp"), F.array(*_features().values()).alias("x")))
    passed = measured.where(~F.col("base_failed"))
    # Every text counts in its group, in its language and in the whole.
    none = F.lit("")
    levels = F.array(*[F.struct(a.alias("language"), b.alias("grp")) for a, b in
                       ((F.col("language"), F.col("grp")), (F.col("language"), none), (none, none))])
    grouped = passed.select(F.explode(levels).alias("level"), "x").select("level.language", "level.grp", "x")
    estimates = materialized(robust_estimates(grouped, ["language", "grp"]))
    whole = estimates.where("language = ''")
    languages = lean_on(estimates.where("language <> '' and grp = ''"), whole, [], LANGUAGE_CENTRE_TEXTS)
    groups = lean_on(estimates.where("grp <> ''"), languages, ["language"], GROUP_TEXTS)
    judged = measured.join(broadcast_below(groups.select("grp", "centre", "precision"), 100_000), "grp", "left")
    distance = F.when(~F.col("base_failed"), F.sqrt(_distance(F.col("x"), F.col("centre"), F.col("precision"))))
    return (judged.withColumn("distance", distance)
            .select(F.col("id").alias(id_col), *COUNTS, "base_failed", "x", "distance",
                    (~F.col("base_failed") & (F.col("distance") <= cutoff)).alias("kept")))
