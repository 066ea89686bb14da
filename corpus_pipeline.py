"""The corpus pipeline: from raw documents to token ids, in stages that each write a table.

Every stage takes the documents that the stage before it kept and returns those it keeps, with the
same columns; the last one returns their tokens.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm import byte_bpe, exact_dedup, mixing, near_dedup, toxicity
from gavel.llm.queries import DOMAIN_WEIGHTS, domain, rank_file, table
from gavel.session import fresh_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not, by a model trained on the labelled ones."""
    weights = toxicity.train(docs, table(spark, sf_dir, "labels").where(~toxicity.held_out()))
    return toxicity.keep_clean(docs, weights)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    dropped = exact_dedup.exact_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    dropped = near_dedup.near_duplicates(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Follow the target weights: documents of short sources repeat, those of long ones are cut to their share.

    Rows that repeat an id share one decision.
    """
    copies = mixing.mix_sources(docs.withColumn("domain", domain(F.col("source"))), ["domain", "lang", "source"],
                                DOMAIN_WEIGHTS).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("copies"))
    # The documents stay in one column, so that theirs cannot clash with those of the decisions.
    whole = docs.select(F.struct(*docs.columns).alias("document"))
    return (whole.join(copies.where("copies > 0"), F.col("document.doc_id").eqNullSafe(F.col("mixed_id")))
            .select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; they decode to its text."""
    return byte_bpe.encode_texts(docs, byte_bpe.read_ranks(rank_file())).select("doc_id", "n_tokens", "token_ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("drop toxic documents", drop_toxic),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each on the stored result of the one before."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        folder = fresh_folder(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
