"""Predefined corpus reports over a directory of documents, labels, benchmark and pages tables.

Each report returns one row per row of its input table.
"""

import math
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.corpus import is_held_out
from foldwise.llm.decontamination import find_contamination
from foldwise.llm.html_extraction import extract_main_text
from foldwise.llm.language_model import ContextMixingModel
from foldwise.llm.line_dedup import remove_boilerplate_lines
from foldwise.llm.mixing import MixPlan, mix_sources
from foldwise.llm.quality import QualityModel
from foldwise.llm.simhash import near_duplicate_groups
from foldwise.llm.substring_dedup import remove_repeated_passages
from foldwise.llm.token_counts import with_token_counts
from foldwise.llm.unigram_baseline import UnigramModel
from foldwise.operators.partitioning import spread
from foldwise.sources.datasets import read_dataset

CONTEXT_TOKENS = 512


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap in words and a hash of the matched item ids."""
    benchmark = read_dataset(spark, data_dir, "benchmark.parquet")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels for evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = is_held_out(3, 1)
    labels = read_dataset(spark, data_dir, "labels.parquet")
    model = QualityModel.fit(docs, labels.filter(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in more than 1% of the documents from the same source."""
    cleaned = remove_boilerplate_lines(_read_documents(spark, data_dir))
    return cleaned.select("doc_id", "source", "n_lines", "n_dropped", "text")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds a 512-token context."""
    tokenizer_file = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    return with_token_counts(_read_documents(spark, data_dir), tokenizer_file).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(spread(read_dataset(spark, data_dir, "pages.parquet")))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def build_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus, cycling source weights 5, 2, 1, with at most two epochs."""
    return mix_sources(docs, weights=(5, 2, 1), budget_share=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words :func:`build_training_mix` selects from each document."""
    return build_training_mix(
        read_dataset(spark, data_dir, "documents.parquet")
    ).report()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under the language model and a unigram baseline.

    One seventh of the documents is held out from training.
    """
    docs = _read_documents(spark, data_dir).select(
        "doc_id", is_held_out(7, 2).alias("held_out"), "text"
    )
    train_docs = docs.filter(~F.col("held_out"))
    model = ContextMixingModel.fit(train_docs)
    baseline = UnigramModel.fit(train_docs)
    partial_scores = baseline.score(
        docs.withColumn("code", model.partial_code(F.col("text")))
    )
    return model.complete_codes(partial_scores).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(baseline.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        (F.col("code.bits") * -math.log10(2)).alias("score"),
        (F.col("code.bits") / F.col("code.n_bytes")).alias("bits_per_byte"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document duplicates from earlier ones, and a hash of the rest."""
    n_removed = F.aggregate(
        "removed_spans", F.lit(0), lambda acc, span: acc + span.stop - span.start
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        n_removed.cast("long").alias("n_removed"),
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_dataset(spark, data_dir, "documents.parquet"))
