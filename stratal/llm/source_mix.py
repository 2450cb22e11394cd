"""Mixing sources to target weights by Poisson replication.

Each source has a target share of the mixture, hence a mean number of times its documents should appear.
Each document gets its own count from the Poisson distribution with that mean, by inverting the
distribution at a number between 0 and 1 hashed from the document's id and a seed.  So the same seed gives the same
mixture on any cluster and after any lost task.  Documents are repeated by their counts and shuffled globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratal.llm.common import broadcast_below, free_name


def tempered_weights(docs: DataFrame, source_col: str = "source", exponent: float = 0.7) -> DataFrame:
    """(source, weight): each source's number of documents raised to ``exponent``, which favours small sources."""
    return (docs.groupBy(docs[source_col].alias("source")).agg(F.count(F.lit(1)).alias("n"))
            .select("source", F.pow("n", F.lit(exponent)).alias("weight")))


def repetition_rates(docs: DataFrame, weights: DataFrame, source_col: str = "source", budget: float = 1.0) -> DataFrame:
    """(source, rate): how often a document of each source should appear on average.

    The mixture has ``budget`` times as many rows as ``docs``.  Sources without a positive weight get rate 0.
    """
    sizes = docs.groupBy(docs[source_col].alias("source")).agg(F.count(F.lit(1)).alias("n"))
    known = weights.select(F.col("source").alias("wanted"), F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    held = sizes.join(known, F.col("source").eqNullSafe(F.col("wanted")), "left").fillna(0.0, ["weight"])
    totals = held.agg(F.sum("n").alias("rows"), F.sum("weight").alias("weights"))
    return held.crossJoin(F.broadcast(totals)).select("source", F.when(
        F.col("weights") > 0, F.col("weight") / F.col("weights") * F.col("rows") * budget / F.col("n")).otherwise(0.0).alias("rate"))


def cumulative_poisson(rate: Column) -> Column:
    """Probabilities of at most 0, 1, 2, ... events, as far as they differ from one."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("sums"))

    def step(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate / k)
        return F.struct(log_p.alias("log_p"), F.concat(
            state["sums"], F.array(F.element_at(state["sums"], -1) + F.exp(log_p))).alias("sums"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, step, lambda s: s["sums"])).otherwise(F.array(F.lit(1.0)))


def uniform_hash(*values: Column) -> Column:
    """A number above 0 and below 1 that depends only on the values."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12) + F.lit(0.5)) * F.lit(2.0 ** -52)


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, id_col: str = "doc_id", source_col: str = "source",
                seed: int = 0, budget: float = 1.0, text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` and ``repetition``, counting the appearances of a row from 1, in global random order.

    ``weights`` has ``source`` and ``weight``; by default small sources are raised by ``tempered_weights``.  A null source is a
    source of its own.  Rows of equal id and source get equal counts; rows without an id are told apart by
    their text, if there is such a column.
    """
    weights = tempered_weights(docs, source_col) if weights is None else weights
    rates = repetition_rates(docs, weights, source_col, budget)
    table = rates.select(F.col("source").alias("_mix_source"), cumulative_poisson(F.col("rate")).alias("_mix_sums"))
    place, times, order = (free_name(docs, n) for n in ("_mix_place", "repetition", "_mix_order"))
    # A null adds nothing to a hash, so rows with an id are drawn by it alone.
    text = F.col(text_col) if text_col in docs.columns else F.lit(None)
    key = [F.col(id_col), F.when(F.col(id_col).isNull(), F.xxhash64(text))]
    placed = docs.withColumn(place, uniform_hash(*key, F.lit("count"), F.lit(seed)))
    joined = placed.join(broadcast_below(table, 100_000), placed[source_col].eqNullSafe(F.col("_mix_source")))
    count = F.size(F.filter("_mix_sums", lambda s: s < F.col(place)))
    repeated = (joined.withColumn(times, F.explode(F.when(count > 0, F.sequence(F.lit(1), count))))
                .drop("_mix_source", "_mix_sums", place)
                .withColumn(order, F.xxhash64(*key, F.col(times), F.lit("order"), F.lit(seed))))
    # Hashed partitions and sorted rows inside them are one random order, without the sample that a global sort takes first.
    return repeated.repartition(F.col(order)).sortWithinPartitions(order).drop(order)
