"""The corpus operators as jobs over a folder that holds one NAME.parquet per table.

Each job applies its operator with production settings to a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratal.llm import piece_codec, token_counts
from stratal.llm.embedding_dedup import near_duplicate_vectors
from stratal.llm.html_extract import extract_articles
from stratal.llm.language_id import identify_language, learn_languages
from stratal.llm.line_dedup import remove_boilerplate
from stratal.llm.phrase_mining import mine_phrases
from stratal.llm.quality_rules import judge_quality
from stratal.llm.secret_scan import listed, scan_secrets
from stratal.llm.simhash_dedup import near_duplicates
from stratal.llm.source_mix import mix_sources
from stratal.llm.token_files import read_documents, read_tokenizer, write_token_files
from stratal.session import scratch_dir


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def article_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every page, without the page's furniture, and its length in characters."""
    articles = extract_articles(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where secrets stand in every document: counts by kind, a digest of the unlinked kinds, and all spans."""
    found = scan_secrets(documents(spark, sf_dir))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest are marked as held out."""
    docs = documents(spark, sf_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_language(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "rejected")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counts.count_tokens(documents(spark, sf_dir), token_counts.ranked_scores())


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links, group and survivor mark of every embedding at a cosine of 0.9 or more."""
    return near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text decoded from them."""
    coded = piece_codec.encode_texts(documents(spark, sf_dir), piece_codec.read_model(), decode=True)
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents repeated to tempered source weights, in random order."""
    return mix_sources(documents(spark, sf_dir))


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents without lines that many sources share."""
    return remove_boilerplate(documents(spark, sf_dir))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, fixed limits and the outlier verdict of every document."""
    return judge_quality(documents(spark, sf_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(documents(spark, sf_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest phrases of two to four words of every language."""
    return mine_phrases(documents(spark, sf_dir))


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from sequence files."""
    folder = scratch_dir(spark, "tokens")
    return read_documents(write_token_files(documents(spark, sf_dir), folder, read_tokenizer(), end_id=2))
