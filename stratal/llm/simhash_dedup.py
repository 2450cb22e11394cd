"""Near-duplicate documents by SimHash, compared exactly in tiles.

Every text gets a 64-bit fingerprint: the majority, bit by bit, of the hashes of its word shingles.
Two documents are linked when their fingerprints differ in at most ``radius`` bits.

Documents with equal fingerprints are one from the start.  Distinct fingerprints are grouped by
the population counts of their four 16-bit quarters.  One differing bit moves one of these
counts by one, so only groups whose counts differ by at most the radius in total can hold links, and
all other pairs of groups are skipped without missing any.  Groups are cut into tiles of bounded
size; the fingerprints of two tiles are compared by exclusive-or and bit counts in numpy.
Each pair of tiles returns at most one edge per fingerprint, which connects the same documents as all its links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratal.llm.common import materialized, spanning_stars, text_slices
from stratal.operators.graph import component_stars

TILE = 2048
SEED = 42
QUARTERS = 4
# Rows of a tile compared at a time with all of the other tile.
BLOCK = 128


def fingerprint(text: str, shingle: int = 3) -> int:
    """The SimHash of a text, as an unsigned 64-bit number; 0 if it has no word.

    ASCII letters are lower-cased, ASCII white space separates words, and repeated shingles count each
    time.  A text of fewer words than a shingle is one shingle.  A bit is set if more than half the hashes have it.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]).tolist()
    starts, ends = [0, *ends[:-1]], [e - 1 for e in ends[min(shingle, len(words)) - 1:]]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends)], np.uint64)
    votes = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 4096):
        votes += np.unpackbits(hashes[k:k + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """(id, fingerprint) for every row, the fingerprint as a signed 64-bit number."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            prints = np.array([fingerprint(t or "", shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("fingerprint", T.LongType())])
    return rows.mapInArrow(compute, schema).withColumnRenamed("id", id_col)


def _group(counts: list[Column] | tuple[int, ...]) -> Column | int:
    """Population counts of the quarters as one number, with room for neighbours on either side."""
    return sum(c * 256 ** k for k, c in enumerate(counts))


def _close_pairs(radius: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[np.ndarray, np.ndarray]] = []
            for row in zip(batch.column("prints"), batch.column("other_prints")):
                a, b = (x.values.to_numpy() for x in row)
                links = []
                for k in range(0, len(a), BLOCK):
                    i, j = np.nonzero(np.bitwise_count((a[k:k + BLOCK, None] ^ b).view(np.uint64)) <= radius)
                    links.append((a[k:k + BLOCK][i], b[j]))
                left, right = map(np.concatenate, zip(*links))
                apart = left != right
                if apart.any():
                    found.append(spanning_stars(left[apart], right[apart]))
            if found:
                src, dst = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], ["src", "dst"])
    return compare


def close_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Edges (src, dst) between fingerprints that connect all pairs within ``radius`` bits.

    ``prints`` has ``fingerprint``, a signed 64-bit number without repeats.
    """
    quarters = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * k).bitwiseAND(F.lit(0xFFFF))) for k in range(QUARTERS)]
    placed = prints.select("fingerprint", _group(quarters).cast("long").alias("grp"))
    # There are at most 17 ** 4 groups, however many fingerprints.
    parts = F.broadcast(placed.groupBy("grp").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("parts")))
    tiles = (placed.join(parts, "grp").withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.col("parts")))
             .groupBy("grp", "part").agg(F.collect_list("fingerprint").alias("prints")))
    steps = [_group(s) for s in product(range(-radius, radius + 1), repeat=QUARTERS) if sum(map(abs, s)) <= radius]
    near = tiles.withColumn("step", F.explode(F.array(*[F.lit(s) for s in steps if s >= 0])))
    near = near.select(F.col("part").alias("near_part"), "step", (F.col("grp") + F.col("step")).alias("grp"),
                       F.col("prints").alias("other_prints"))
    pairs = (tiles.join(near, "grp").where((F.col("step") > 0) | (F.col("part") <= F.col("near_part")))
             .select("prints", "other_prints"))
    return pairs.mapInArrow(_close_pairs(radius), "src long, dst long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    radius: int = 2) -> DataFrame:
    """(id, fingerprint, component_id) for every row; ids may be of any type that has an order.

    ``component_id`` is the smallest id reachable over links, the row's own included.  Texts without a word
    have fingerprint 0 and are linked like any other.  Repeated rows are kept.  Rows without an
    id link no others; they get the component of their equals, or null.
    """
    marked = materialized(fingerprints(docs, id_col, text_col, shingle).withColumnRenamed(id_col, "id"))
    first = materialized(marked.where(F.col("id").isNotNull()).groupBy("fingerprint").agg(F.min("id").alias("first")))
    linked = component_stars(close_fingerprints(first, radius)).withColumnRenamed("id", "fingerprint")
    groups = first.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(lowest, "component").select("fingerprint", "component_id")
    return (marked.join(named, "fingerprint", "left")
            .select(F.col("id").alias(id_col), "fingerprint", "component_id"))
