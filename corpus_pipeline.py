"""From raw documents to a training mix, in five stages.

``python -c "import corpus_pipeline"`` needs only the library on the path.  Each
stage takes a session, the documents that the stage before kept and the folder
of the other tables; its result is written as Parquet and read by the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import contamination, language, line_chunks, mixing, simhash
from shelfwise.llm.storage import column, stored
from shelfwise.sources.tables import read_table


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def keep_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents in which no language can be told: those without a letter.

    Profiles are learnt from the documents' own ``lang``.  Without any, only
    letters count.
    """
    profiles = language.learn_profiles(docs) or {language.UNKNOWN + "-any": language.bundle([])}
    lang, score = unused_name(docs, "language"), unused_name(docs, "similarity")
    found = language.identify(docs, profiles, lang_as=lang, score_as=score)
    return found.where(F.col(lang) != language.UNKNOWN).select(*map(column, docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut passages that stand in an earlier document; documents left without text go."""
    removed = unused_name(docs, "removed_lines")
    clean = line_chunks.remove_repeats(docs, removed_as=removed)
    left = (F.col(removed) == 0) | F.col("text").rlike(r"\S")
    size = F.when(F.col(removed) == 0, F.col("n_chars")).otherwise(F.length("text"))
    return clean.where(left).select(*[size.cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else column(c)
                                      for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Of documents whose fingerprints hang together, keep the one with the smallest id.

    A row that repeats another in id and text goes; one without an id stays.
    """
    found = simhash.near_duplicates(docs)
    gone = stored(found.where("doc_id <> component").select(F.col("doc_id").alias("_copy")), "copies")
    kept = docs.join(gone, F.col("doc_id") == F.col("_copy"), "left_anti")
    again = stored(found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
                   .select(F.col("doc_id").alias("_again")), "repeated")
    once = kept.join(again, F.col("doc_id") == F.col("_again"), "left_anti")
    return once.unionByName(kept.join(again, F.col("doc_id") == F.col("_again"), "left_semi")
                            .dropDuplicates(["doc_id", "text"]))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return contamination.decontaminate(docs, read_table(spark, base, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take sources by weight; ``copies`` says how often a document goes into the mix."""
    return mixing.mixed_documents(docs)


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("language", keep_known_languages),
    ("repeated passages", cut_repeated_passages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_documents),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
