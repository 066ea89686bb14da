"""Corpus jobs over the `documents`, `labels` and `embeddings` tables of one folder.

Each function takes a session and the folder and returns one row per document (or per match).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm import (byte_bpe, decontamination, exact_dedup, language_model, mixing, near_dedup, phrase_dedup, secret_scan,
                       suffix_dedup, toxicity, vector_search)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur twice in the corpus."""
    return (suffix_dedup.remove_repeated_strings(table(spark, folder, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256")))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by a bigram model; one document in seven is never learned from."""
    return (language_model.score_corpus(table(spark, folder, "documents"))
            .select("doc_id", language_model.held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens",
                    "base_score", "score"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; one labelled document in five is kept out of training."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", "toxic")
    weights = toxicity.train(documents, labels.where(~toxicity.held_out()))
    return (toxicity.score_documents(documents, weights)
            .select("doc_id", toxicity.held_out().alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted"), "worst_sentence", "worst_score"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal documents and the one that stays of each."""
    return (exact_dedup.exact_duplicates(table(spark, folder, "documents"))
            .select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"))


def repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 13 words that an earlier one has."""
    return (phrase_dedup.remove_repeated_phrases(table(spark, folder, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = (table(spark, folder, "embeddings").where(vector_search.usable(F.col("embedding")))
               .select("vec_id", vector_search.quantised(F.col("embedding")).alias("vector")))
    return vector_search.top_matches(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and a digest of pattern matches, and all spans as text."""
    spans = F.col("spans")
    fixed = F.filter(spans, lambda s: s["kind"] != "random")
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(spans) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex")]
    return (secret_scan.scan_secrets(table(spark, folder, "documents"))
            .select("doc_id", *counts, F.sha2(_listed(fixed), 256).alias("base_sha256"), _listed(spans).alias("spans")))


# Example domains of the sources: the number that ends a source's name decides.
DOMAINS = ["web", "reference", "forum", "news"]
DOMAIN_WEIGHTS = {("web",): 4.0, ("reference",): 3.0, ("forum",): 1.0, ("news",): 2.0}


def domain(source: Column) -> Column:
    number = F.coalesce(F.regexp_extract(source, "(\\d+)$", 1).try_cast("long"), F.lit(0))
    return F.element_at(F.array(*map(F.lit, DOMAINS)), (number % len(DOMAINS) + 1).cast("int"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mixture with target weights by domain, even within each."""
    documents = table(spark, folder, "documents").withColumn("domain", domain(F.col("source")))
    return mixing.mix_sources(documents, ["domain", "lang", "source"], DOMAIN_WEIGHTS)


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def byte_bpe_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text decoded from them."""
    ranks = byte_bpe.read_ranks(rank_file())
    return (byte_bpe.encode_texts(table(spark, folder, "documents"), ranks)
            .select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in passages of the benchmark, and the items they come from."""
    found = decontamination.find_benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
