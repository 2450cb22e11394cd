"""Near-duplicate embeddings by lattice hashing with verified cosines.

Each of several tables projects the unit vectors to eight random dimensions and decodes
the result to the nearest point of the E8 lattice, whose cells are the roundest known in eight
dimensions.  A vector lives in its home cell and also probes the neighbouring cells nearest to it, so
that a pair split by a cell's wall still meets.  Vectors that meet are compared by
their cosine in double precision, tile against tile.

Equal vectors are one from the start.  A crowded cell is cut into tiles of bounded size.  A pair that
meets in several cells is counted only in the first of them, so tiles return one row per vector
instead of one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratal.llm.common import broadcast_below, materialized, spanning_stars
from stratal.operators.graph import component_stars

TABLES = 6
# Neighbouring cells probed in each table.
PROBES = 2
# Eight times the standard deviation, in lattice steps, of a unit vector's projection on one dimension.
# Larger collections want finer cells and more tables.
FINENESS = 4.5
TILE = 1024
NEVER = np.iinfo(np.int64).max


def lattice_neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8: the steps from a cell to those that touch it."""
    whole = []
    for i, j in combinations(range(8), 2):
        for a, b in product((1.0, -1.0), repeat=2):
            whole.append(np.zeros(8))
            whole[-1][[i, j]] = a, b
    halves = [s for s in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
    return np.array([*whole, *halves])


def nearest_lattice_point(points: np.ndarray) -> np.ndarray:
    """The nearest E8 point of each row: the better of the nearest whole and the nearest half-shifted one."""
    def even_sum(x: np.ndarray) -> np.ndarray:
        near = np.rint(x)
        rows, off = np.arange(len(x)), x - near
        worst = np.abs(off).argmax(1)
        # An odd sum is mended where rounding the other way costs least.
        near[rows, worst] += np.where(off[rows, worst] >= 0, 1, -1) * (near.sum(1) % 2 != 0)
        return near

    whole, half = even_sum(points), even_sum(points - 0.5) + 0.5
    nearer = ((points - whole) ** 2).sum(1) <= ((points - half) ** 2).sum(1)
    return np.where(nearer[:, None], whole, half)


def unit_vectors(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def lattice_codes(units: np.ndarray) -> np.ndarray:
    """For each unit vector and table, the codes of its home cell and of the cells it probes.

    A code holds the table in its highest bits and a hash of the cell below.
    """
    dims, steps = units.shape[1], lattice_neighbours()
    codes = np.empty((len(units), TABLES, 1 + PROBES), np.int64)
    for table in range(TABLES):
        rng = np.random.default_rng([dims, table])
        at = units @ rng.normal(size=(dims, 8)) * (FINENESS / 8)
        home = nearest_lattice_point(at)
        near = np.argsort(-((at - home) @ steps.T), axis=1, kind="stable")[:, :PROBES]
        cells = np.concatenate([home[:, None], home[:, None] + steps[near]], axis=1)
        mixer = rng.integers(1, 1 << 62, 8, dtype=np.int64) | 1
        hashed = ((2 * cells).astype(np.int64) * mixer).sum(2).view(np.uint64)
        codes[:, table] = (hashed >> np.uint64(8)).astype(np.int64) | table << 56
    return codes


def _with_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column("vector")
        sizes = np.diff(vectors.offsets.to_numpy())
        codes = np.empty((len(sizes), TABLES * (1 + PROBES)), np.int64)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            units = unit_vectors(vectors.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), size))
            codes[rows] = lattice_codes(units).reshape(len(rows), -1)
        width = codes.shape[1]
        offsets = pa.array(np.arange(0, codes.size + 1, width, dtype=np.int32))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(codes.ravel()))],
                                         [*batch.schema.names, "codes"])


def _meeting(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For pairs of code rows, the lowest code that is home to one and home to or probed by the other."""
    first = np.full(len(a), NEVER)
    for table in range(TABLES):
        for home, other in ((a[:, table, 0], b[:, table]), (b[:, table, 0], a[:, table])):
            first = np.minimum(first, np.where((other == home[:, None]).any(1), home, NEVER))
    return first


def _members(tile: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    rows = tile.values
    ids, copies, vectors, codes = (rows.field(k) for k in ("id", "copies", "vector", "codes"))
    return (ids.to_numpy(), copies.to_numpy(), unit_vectors(vectors.flatten().to_numpy().reshape(len(rows), -1)),
            codes.flatten().to_numpy().reshape(len(rows), TABLES, 1 + PROBES))


def _links(threshold: float):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for code, same, left, right in zip(*(batch.column(c) for c in ("code", "same", "left", "right"))):
                ids, copies, units, codes = _members(left)
                other_ids, other_copies, other_units, other_codes = _members(right)
                i, j = np.nonzero(units @ other_units.T >= threshold)
                if same.as_py():
                    once = ids[i] < other_ids[j]
                    i, j = i[once], j[once]
                first = _meeting(codes[i], other_codes[j]) == code.as_py()
                i, j = i[first], j[first]
                if not len(i):
                    continue
                # Links by vector, counting the copies of the other, and edges that connect what is linked.
                a, b = ids[i], other_ids[j]
                nodes, flat = np.unique(np.concatenate([a, b]), return_inverse=True)
                counts = np.bincount(flat, np.concatenate([other_copies[j], copies[i]])).astype(np.int64)
                hubs = nodes.copy()
                members, lowest = spanning_stars(a, b)
                hubs[np.searchsorted(nodes, members)] = lowest
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(hubs), pa.array(counts)], ["src", "dst", "links"])
    return link


def near_duplicate_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           threshold: float = 0.9) -> DataFrame:
    """(id, n_links, component_id, kept) for every row; ids are 64-bit integers.

    ``n_links`` counts the other rows whose cosine reaches ``threshold``, ``component_id`` is the smallest id
    reachable over links, and ``kept`` marks the rows that have that id.  Vectors that are null, empty or zero, or hold
    null or non-finite components, link with nothing.  Vectors of different lengths do not link.
    Repeated rows are copies that link with each other.
    """
    sound = F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                       & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = embeddings.select(embeddings[id_col].cast("long").alias("id"), embeddings[vector_col].alias("vector"))
    keyed = rows.select("id", "vector", F.when(sound, F.struct(
        F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b"))).alias("same"))
    distinct = materialized(keyed.where(F.col("same").isNotNull() & F.col("id").isNotNull()).groupBy("same")
                            .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")))
    bare = distinct.select("id", "copies", "vector")
    coded = bare.mapInArrow(_with_codes, T.StructType([*bare.schema.fields, T.StructField("codes", T.ArrayType(T.LongType()))]))
    placed = coded.select(F.posexplode("codes").alias("k", "code"), F.struct("id", "copies", "vector", "codes").alias("m"))
    placed = placed.withColumn("home", F.col("k") % (1 + PROBES) == 0).drop("k")
    crowded = placed.groupBy("code").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("parts")).where("parts > 1")
    tiles = (placed.join(broadcast_below(crowded, 100_000), "code", "left")
             .withColumn("part", F.pmod(F.xxhash64("m.id"), F.coalesce("parts", F.lit(1))))
             .groupBy("code", "home", "part").agg(F.collect_list("m").alias("members")))
    left = tiles.where("home").select("code", F.col("part").alias("left_part"), F.col("members").alias("left"))
    pairs = (left.join(tiles.withColumnRenamed("members", "right"), "code")
             .where(~F.col("home") | (F.col("left_part") <= F.col("part")))
             .where((F.size("right") > 1) | (F.size("left") > 1) | ~F.col("home") | (F.col("left_part") < F.col("part")))
             .select("code", (F.col("home") & (F.col("left_part") == F.col("part"))).alias("same"), "left", "right"))
    links = materialized(pairs.mapInArrow(_links(threshold), "src long, dst long, links long"))
    counts = links.groupBy("src").agg(F.sum("links").alias("links")).withColumnRenamed("src", "id")
    stars = component_stars(links)
    found = (distinct.select("same", "id", "copies").join(counts, "id", "left").join(stars, "id", "left")
             .select("same", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return (keyed.select("id", "same").join(found, "same", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))
