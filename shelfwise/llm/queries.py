"""The corpus operators applied to the tables of a folder.

Every function takes a session and the folder, works on whole tables and
returns a lazy DataFrame.  Where a model is learnt, held-out rows are chosen by
the checksum of their id and take no part in learning.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (alignment, contamination, context_mixing, language, line_chunks, mixing, phrases, quality,
                           simhash, token_ids, toxicity, warc)
from shelfwise.sources.tables import read_table


def id_remainder(folds: int, key: str = "doc_id") -> Column:
    """Fold number of a row by the CRC-32 of its id's text."""
    return F.crc32(F.col(key).cast("string")) % folds


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents that contain a benchmark item, one row per document and item."""
    return contamination.contained_items(read_table(spark, base, "documents"),
                                         read_table(spark, base, "benchmark"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint and the smallest document id that its links lead to."""
    found = simhash.near_duplicates(read_table(spark, base, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words the mix takes from every document."""
    sizes = mixing.stored(mixing.document_sizes(read_table(spark, base, "documents")), "sizes")
    return mixing.take(sizes, mixing.plan_mix(sizes)).select(
        F.col("key").alias("doc_id"), "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from learning."""
    docs = read_table(spark, base, "documents")
    held_out = id_remainder(3) == 1
    profiles = language.learn_profiles(docs.where(~held_out))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), profiles).drop("text")


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log probability of every document; a fifth of them is held out from learning."""
    held_out = id_remainder(5) == 1
    found = context_mixing.score_texts(read_table(spark, base, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score", "bits_per_byte")


def without_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text without the passages that stand in an earlier one."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return line_chunks.remove_repeats(docs)


def quality_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Measurements, failure bits and verdict of every document."""
    rows = quality.ledger(read_table(spark, base, "documents"))
    base_failed = ~quality.passes("base-1")
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       base_failed.alias("base_failed"), (~base_failed & quality.passes("prose-1")).alias("kept"),
                       "failures")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """What each page became in the archives, as read back from them."""
    return warc.archive_and_read(read_table(spark, base, "pages"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labelled ones is held out from learning."""
    docs = read_table(spark, base, "documents")
    held_out = id_remainder(5) == 0
    labels = read_table(spark, base, "labels").where("toxic is not null") \
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).hint("merge")
    labelled = docs.where(~held_out).join(labels, "doc_id").select(F.col("doc_id").alias("key"), "text", "toxic")
    scored = toxicity.score(docs.select("doc_id", held_out.alias("held_out"), "text"), *toxicity.train(labelled))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids, and of the bytes they decode to.

    ``tokenizers`` is the folder of the vocabulary, by default ``TOKENIZER_DIR``.
    """
    ranks = token_ids.read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    found = token_ids.decode_ids(token_ids.encode_texts(read_table(spark, base, "documents"), ranks), ranks)
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def aligned_tokenizers(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in every document.

    ``tokenizers`` is the folder of the vocabularies, by default ``TOKENIZER_DIR``.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    pair = alignment.Pair.read(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    found = alignment.align_tokens(read_table(spark, base, "documents"), pair)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")


def firm_phrases(spark: SparkSession, base: str) -> DataFrame:
    """Each language's 2,000 firmest phrases of two to four words."""
    return phrases.collocations(read_table(spark, base, "documents"))
