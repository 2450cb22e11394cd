"""Hard negatives for contrastive training: rows of another label that score close to, but not above, a positive.

Scores are inner products of vectors scaled to whole numbers, so they are exact.  To compute few of them, every row
stores its angles to some reference directions.  If an anchor and a row lie at angles a and b to a reference, the angle between
them is at least |a - b| and at most a + b.  The cosines of both, times the lengths of the vectors and widened
by more than any rounding, bound the score.

Rows are packed into tiles and sorted by their nearest reference and their angle to it, so that each window of neighbours spans
narrow ranges of angles and lengths.  An anchor is scored only against windows whose bounds overlap the scores it looks
for: first those of its best positives so far, then those between a share of each positive's score and that score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratal.llm.common import materialized

# Components are multiplied by this and rounded down.
SCALE = 256
REFERENCES = 16
# Rows and anchors that are packed together, and rows in a window of neighbours.
TILE, ANCHORS, WINDOW = 4096, 512, 64
# Parts of the rows that anchors are sent to.
CELLS = 1024
# Vectors of this length or more, after scaling, take no part: 64 bits would not hold 100 times their scores.
LONGEST = 1 << 28
# Stored angles are off by less than this.
SLACK = 1e-5
NONE = np.iinfo(np.int64).min


def scaled_rows(embeddings: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(id, label, vector) with whole components, one row per id; unusable rows are left out."""
    kind = embeddings.schema[label_col].dataType
    label = embeddings[label_col].cast("long") if isinstance(kind, T.IntegralType) else F.xxhash64(embeddings[label_col].cast("string"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LONGEST))
    rows = (embeddings.where(embeddings[label_col].isNotNull() & embeddings[id_col].isNotNull())
            .select(embeddings[id_col].cast("long").alias("id"), label.alias("label"), embeddings[vector_col].alias("vector"))
            .where(sound).withColumn("vector", F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE))))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    return (rows.where(length < LONGEST).withColumn("vector", F.col("vector").cast("array<int>"))
            .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector"))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def with_angles(rows: DataFrame, references: dict[int, np.ndarray]) -> DataFrame:
    """Add ``angles`` to the reference directions of the same number of dimensions, and ``near``, the least of them with its place."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, angles = batch.column("vector"), np.empty((batch.num_rows, REFERENCES), np.float32)
            sizes = np.diff(column.offsets.to_numpy())
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                vectors = _matrix(column.take(pa.array(at)))
                lengths = np.sqrt((vectors * vectors).sum(1, keepdims=True))
                angles[at] = np.arccos(np.clip(vectors @ references[size].T / np.maximum(lengths, 1), -1, 1))
            near = angles.argmin(1) * 4.0 + angles.min(1)
            offsets = pa.array(np.arange(0, angles.size + 1, REFERENCES, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(angles.ravel())), pa.array(near)], names)

    schema = T.StructType([*rows.schema.fields, T.StructField("angles", T.ArrayType(T.FloatType())), T.StructField("near", T.DoubleType())])
    names = schema.names
    return rows.mapInArrow(measure, schema)


def reference_directions(rows: DataFrame) -> dict[int, np.ndarray]:
    """Up to ``REFERENCES`` directions for each number of dimensions: vectors that a hash of their ids picks."""
    first = Window.partitionBy(F.size("vector").alias("size")).orderBy(F.xxhash64("id"), "id")
    picked = rows.withColumn("k", F.row_number().over(first)).where(F.col("k") <= REFERENCES).select("vector").collect()
    found: dict[int, list] = {}
    for row in picked:
        found.setdefault(len(row.vector), []).append(row.vector)
    out = {}
    for size, vectors in found.items():
        directions = np.resize(np.array(vectors, np.float64), (REFERENCES, size))
        out[size] = directions / np.maximum(np.sqrt((directions * directions).sum(1, keepdims=True)), 1)
    return out


def packed(rows: DataFrame, tile: int, *more: str) -> DataFrame:
    """Rows of one size and group of labels, packed into tiles of about ``tile``: (size, grp, part, members)."""
    keyed = rows.withColumn("size", F.size("vector")).withColumn("grp", F.pmod(F.xxhash64("label"), F.lit(16)))
    parts = keyed.groupBy("size", "grp").agg(F.ceil(F.count(F.lit(1)) / tile).alias("parts"))
    return (keyed.join(parts, ["size", "grp"]).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
            .groupBy("size", "grp", "part").agg(F.collect_list(F.struct("near", "id", "label", "vector", "angles", *more)).alias("members")))


def score_bounds(anchor_lengths: np.ndarray, anchor_angles: np.ndarray, lengths: np.ndarray, angles: np.ndarray,
                 starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score that each anchor can have with any row of each window."""
    low, high = (f.reduceat(angles, starts) for f in (np.minimum, np.maximum))
    short, long = (f.reduceat(lengths, starts) for f in (np.minimum, np.maximum))
    a = anchor_angles[:, None]
    apart = np.maximum(a - high, low - a).max(2) - SLACK
    reach = np.minimum(a + high, 2 * np.pi - a - low).min(2) + SLACK
    best, worst = np.cos(np.maximum(apart, 0)), np.cos(np.minimum(reach, np.pi))
    slack = 1 + 1e-9 * anchor_lengths[:, None] * long
    return (anchor_lengths[:, None] * np.where(worst > 0, short, long) * worst - slack,
            anchor_lengths[:, None] * np.where(best > 0, long, short) * best + slack)


def exact_scores(a: np.ndarray, b: np.ndarray, greatest: float) -> np.ndarray:
    """Inner products of whole-numbered vectors; every partial sum stays below ``greatest``."""
    if greatest < 2 ** 52:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def best_of(scores: np.ndarray, ids: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (row, column) of the ``keep`` highest scores of each row; ties go to the smaller id, and ``NONE`` is no score."""
    if scores.shape[1] > keep:
        least = np.partition(scores, -keep, axis=1)[:, -keep][:, None]
        i, j = np.nonzero((scores >= least) & (scores > NONE))
    else:
        i, j = np.nonzero(scores > NONE)
    order = np.lexsort((ids[j], -scores[i, j], i))
    i, j = i[order], j[order]
    first = np.searchsorted(i, i)
    chosen = np.arange(len(i)) - first < keep
    return i[chosen], j[chosen]


def _tile(members: pa.ListScalar) -> tuple[dict[str, np.ndarray], pa.StructArray]:
    rows = members.values
    rows = rows.take(pa.array(np.argsort(rows.field("near").to_numpy(), kind="stable")))
    vectors = _matrix(rows.field("vector"))
    return {"id": rows.field("id").to_numpy(), "label": rows.field("label").to_numpy(), "vector": vectors,
            "length": np.sqrt((vectors * vectors).sum(1)), "angles": _matrix(rows.field("angles"))}, rows


def _search(keep: int, share: int):
    """Per anchor, the best rows of its own label; for anchors with positives, the best of other labels within each one's range."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, members in zip(batch.column("anchors"), batch.column("members")):
                (a, raw), (x, _) = _tile(queries), _tile(members)
                starts = np.arange(0, len(x["id"]), WINDOW)
                low, high = score_bounds(a["length"], a["angles"], x["length"], x["angles"], starts)
                same = a["label"][:, None] == x["label"]
                scores = np.full(same.shape, NONE)
                greatest = a["length"].max() * x["length"].max()
                if "positives" not in raw.type.names:
                    # Windows in the order of their promise: those that cannot beat the best so far are skipped.
                    least = np.full(len(a["id"]), -np.inf)
                    for w in np.argsort(-high.max(0)):
                        rows = np.s_[starts[w]:starts[w] + WINDOW]
                        some = np.flatnonzero((high[:, w] >= least) & same[:, rows].any(1))
                        if len(some):
                            found = exact_scores(a["vector"][some], x["vector"][rows], greatest)
                            scores[some, rows] = np.where(same[some, rows] & (a["id"][some, None] != x["id"][rows]), found, NONE)
                            if found.shape[1] >= keep:
                                top = np.partition(scores[some, rows], -keep, axis=1)[:, -keep]
                                least[some] = np.maximum(least[some], np.where(top > NONE, top, -np.inf))
                    i, j = best_of(scores, x["id"], keep)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (a["id"][i], np.zeros(len(i), np.int64), np.zeros(len(i), np.int64),
                                                                            x["id"][j], scores[i, j])], NAMES)
                    continue
                goals = raw.field("positives")
                owner, goals = goals.value_parent_indices().to_numpy(), goals.flatten()
                ids, wanted = goals.field("id").to_numpy(), goals.field("score").to_numpy()
                for w, start in enumerate(starts):
                    rows = np.s_[start:start + WINDOW]
                    some = np.unique(owner[(high[owner, w] >= wanted * (share / 100) - 1) & (low[owner, w] <= wanted)])
                    if len(some):
                        found = exact_scores(a["vector"][some], x["vector"][rows], greatest)
                        scores[some, rows] = np.where(same[some, rows], NONE, found)
                # One pass per place among the positives keeps the memory that of one table of scores.
                place = np.arange(len(owner)) - np.searchsorted(owner, owner)
                for k in range(place.max(initial=-1) + 1):
                    at = np.flatnonzero(place == k)
                    own, goal = scores[owner[at]], wanted[at, None]
                    fits = (own > NONE) & (own <= goal)
                    fits[fits] = (100 * own >= share * goal)[fits]
                    own = np.where(fits, own, NONE)
                    i, j = best_of(own, x["id"], keep)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (a["id"][owner[at][i]], ids[at][i], wanted[at][i], x["id"][j], own[i, j])], NAMES)
    return search


NAMES = ["anchor_id", "positive_id", "positive_score", "id", "score"]


def _best(anchors: DataFrame, tiles: DataFrame, keep: int, share: int, same_group: bool) -> DataFrame:
    """The best ``keep`` rows of each anchor and positive over all tiles, ranked from 1."""
    cells = F.explode(F.sequence(F.lit(0), F.lit(CELLS - 1)))
    used = tiles.select("cell").distinct()
    sent = (anchors.select("size", F.col("grp").alias("anchor_grp"), F.col("members").alias("anchors"), cells.alias("cell"))
            .join(used, "cell", "left_semi"))
    pairs = tiles.join(sent, ["size", "cell"])
    if same_group:
        pairs = pairs.where("grp = anchor_grp")
    found = pairs.select("anchors", "members").mapInArrow(_search(keep, share), ", ".join(f"{n} long" for n in NAMES))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine_hard_negatives(embeddings: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, share: int = 80,
                        id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``anchors`` selects.

    ``anchors`` is a condition on ``id``.  An anchor's positives are its highest-scoring other rows of the same label; the
    negatives of each are the highest-scoring rows of other labels between ``share`` percent of the positive's score and that
    score.  Ties go to the smaller id.  Ids are 64-bit integers.  Rows without an id, label or vector, or with a null or non-finite
    component, take no part, nor do vectors too long for 64-bit scores; only vectors of equal size meet.  Of rows that
    share an id, the one with the smallest label and vector counts.
    """
    rows = materialized(scaled_rows(embeddings, id_col, vector_col, label_col))
    references = reference_directions(rows)
    measured = with_angles(rows, references)
    tiles = materialized(packed(measured, TILE).withColumn("cell", F.pmod(F.xxhash64("size", "grp", "part"), F.lit(CELLS))))
    chosen = materialized(measured.where(anchors))
    best = _best(packed(chosen, ANCHORS), tiles, positives, share, same_group=True)
    goals = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    found = _best(packed(chosen.join(goals, "id"), ANCHORS, "positives"), tiles, negatives, share, same_group=False)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
