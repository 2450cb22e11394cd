"""From raw documents to training tokens in five stages.

Each stage takes (spark, docs, sf_dir) and works on all that the stage before it kept.  ``run`` writes each
stage's documents as Parquet under the session's shared checkpoint folder and reads them again,
so a lost executor repeats tasks of one stage only, and every stage's output can be inspected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratal.llm import piece_codec
from stratal.llm.common import broadcast_below, free_name, materialized
from stratal.llm.line_dedup import remove_boilerplate
from stratal.llm.quality_rules import judge_quality
from stratal.llm.simhash_dedup import near_duplicates
from stratal.llm.source_mix import mix_sources
from stratal.session import scratch_dir

# Ids of removed documents that are broadcast; more of them are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def without(docs: DataFrame, removed: DataFrame, key: str) -> DataFrame:
    """The documents whose key is not among the removed ones."""
    return docs.join(broadcast_below(removed.select(key), BROADCAST_IDS), key, "left_anti")


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that names each row by its id and content, and that column's name."""
    key = free_name(docs, "_row_key")
    return docs.withColumn(key, F.struct("doc_id", F.xxhash64("text", "lang", "source").alias("content"))), key


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed limits or are outliers of their language and source.

    Each row is judged by its own text, also where several rows share an id or have none.
    """
    keyed, key = with_row_key(docs)
    return without(keyed, judge_quality(keyed, id_col=key).where("not kept"), key).select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that many sources share; the document count stays."""
    cut = remove_boilerplate(docs).select(*docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the smallest id of each near-duplicate group.

    Rows are told apart by id and content, so a text stays if only its id occurs in another group.  Of repeated rows
    one stays.  Rows without an id all stay.
    """
    keyed, key = with_row_key(docs)
    groups = materialized(near_duplicates(keyed.where("doc_id is not null"), id_col=key))
    repeated = groups.where(F.col(key) == F.col("component_id")).groupBy(key).count().where("count > 1").select(key)
    repeated = broadcast_below(repeated, BROADCAST_IDS)
    first = without(keyed, groups.where(F.col(key) != F.col("component_id")), key)
    single = first.join(repeated, key, "left_anti")
    return single.unionByName(first.join(repeated, key, "left_semi").dropDuplicates([key])).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and shuffle documents so that small sources weigh more."""
    return mix_sources(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return piece_codec.encode_texts(docs, piece_codec.read_model(), decode=True)


STAGES = [
    ("quality rules", reject_low_quality),
    ("line dedup", drop_boilerplate),
    ("near-duplicate documents", drop_near_duplicates),
    ("source mixing", mix_to_weights),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
