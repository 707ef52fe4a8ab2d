"""Prepare a corpus for training: five stages, each written before the next one reads it.

    run(spark, folder)

applies them to the ``documents`` of a folder of tables and returns the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.line_dedup import remove_repeated_lines
from sightline.llm.mixing import mix
from sightline.llm.near_duplicates import keep_one_of_each_group
from sightline.llm.pieces import encode_texts
from sightline.llm.text import read_table, tokenizer_file
from sightline.llm.toxicity import fit_on_sample, score_toxicity
from sightline.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity is under 0.5, by a model fitted on the labelled ones."""
    model = fit_on_sample(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, model).where("score < 0.5").select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that an earlier one has; ``n_chars`` follows the text."""
    cleaned = remove_repeated_lines(docs)
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("removed") > 0, F.length("text").cast("long")).otherwise(F.col("doc.n_chars"))}
    return cleaned.select(*[changed.get(name, F.col(f"doc.`{name}`")).alias(name) for name in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources mixed to their target weights; documents may repeat or go."""
    return mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document: ``doc_id, source, ids``."""
    return encode_texts(docs, tokenizer_file("piece_bpe_32k.model")).select("doc.doc_id", "doc.source", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages in order; each one's result is a table in the shared scratch folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
