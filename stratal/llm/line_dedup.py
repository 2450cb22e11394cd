"""Cross-site boilerplate lines, found by the number of distinct sites that carry them.

Every line has a HyperLogLog sketch of its sites, which merges by aggregation: however often a line occurs, each task
passes on one small sketch.  Sketches decide lines that are clearly above or below the threshold.  For those
within the sketch's error of it, distinct sites are counted exactly.  A line on enough sites is boilerplate and is
removed from every document but the one of the smallest id, so that no text is lost altogether.

Only DataFrame functions run here, so no row leaves the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratal.llm.common import broadcast_below, free_name

# Sketches have 2 ** SKETCH_BITS registers, which bounds their relative error.
SKETCH_BITS = 10
ERROR = 3 * 1.04 / math.sqrt(2 ** SKETCH_BITS)


def line_keys(text: Column) -> Column:
    """A hash of every line without the white space around it; null for blank lines."""
    return F.transform(F.split(text, "\n", -1), lambda line: F.when(F.trim(F.translate(line, "\t\r", "  ")) != "", F.xxhash64(F.trim(F.translate(line, "\t\r", "  ")))))


def boilerplate_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """(line, keeper) of the lines found on at least ``min_sites`` distinct sites.

    ``lines`` has ``line``, ``site`` and ``id``; ``keeper`` is the smallest id.  Null sites are no sites.
    """
    sites = lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"), F.min("id").alias("keeper"))
    spread = (sites.select("line", "keeper", F.hll_sketch_estimate("sketch").alias("sites"))
              .where(F.col("sites") >= math.floor(min_sites * (1 - ERROR))))
    spread = broadcast_below(spread, 500_000)
    near = F.col("sites") <= math.ceil(min_sites * (1 + ERROR))
    exact = (lines.join(spread.where(near).select("line"), "line").groupBy("line")
             .agg(F.countDistinct("site").alias("exact")).where(F.col("exact") >= min_sites))
    sure = spread.where(~near).select("line", "keeper")
    return sure.unionByName(spread.where(near).join(exact, "line").select("line", "keeper"))


def remove_boilerplate(docs: DataFrame, id_col: str = "doc_id", site_col: str = "source", text_col: str = "text",
                       min_sites: int = 10) -> DataFrame:
    """``docs`` with boilerplate lines cut from the text, and ``removed_lines``, their number.

    Blank lines stay.  A null text stays null, a text of boilerplate only becomes empty, and rows without an id stay
    as they are.  Repeated rows are treated alike.  If ``docs`` has a column ``removed_lines``, the new one gets another name.
    """
    ident, text = F.col("id"), docs[text_col]
    version, at, count = (free_name(docs, n) for n in ("_line_text", "_line_at", "removed_lines"))
    lines = docs.where(docs[id_col].isNotNull()).select(
        docs[id_col].alias("id"), docs[site_col].cast("string").alias("site"), F.xxhash64(text).alias("version"),
        F.posexplode(line_keys(text)).alias("at", "line")).where("line is not null")
    found = broadcast_below(boilerplate_lines(lines.select("id", "site", "line"), min_sites), 500_000)
    hits = (lines.join(found, "line").where(ident != F.col("keeper"))
            .groupBy("id", "version").agg(F.collect_set("at").alias(at))
            .withColumnsRenamed({"id": "_line_id", "version": "_line_version"}))
    marked = docs.withColumn(version, F.xxhash64(text))
    joined = marked.join(hits, (marked[id_col] == hits["_line_id"]) & (marked[version] == hits["_line_version"]), "left")
    split = F.split(F.col(text_col), "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col(at))
    cut = F.array_join(F.transform(kept, lambda k: F.get(split, k)), "\n")
    return joined.select(*[F.when(F.col(at).isNull(), F.col(c)).otherwise(cut).alias(c) if c == text_col else F.col(c) for c in docs.columns],
                         F.coalesce(F.size(at), F.lit(0)).alias(count))
