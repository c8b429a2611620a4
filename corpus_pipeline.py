"""Five-stage pipeline that builds a training mix from raw documents.

Each stage writes Parquet that the next stage reads back, so an executor failure recomputes only
part of one stage, and an interrupted run resumes after the last completed stage.

Every stage processes texts without truncation, accepts null and duplicate ids, preserves extra
columns, and returns an empty table for empty input. See the operators' docstrings for details.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.columns import column
from foldwise.llm import (
    QualityModel,
    drop_contaminated,
    drop_near_duplicates,
    remove_boilerplate_lines,
)
from foldwise.llm.corpus import is_held_out
from foldwise.llm.queries import build_training_mix
from foldwise.sources.datasets import read_dataset
from foldwise.sources.files import claim_folder, describe_input, join_path, write_once
from foldwise.sources.workspace import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, using the same classifier that the quality report evaluates.

    Null text is scored as empty, duplicate rows get the same prediction, and ties are kept.
    """
    labels = read_dataset(spark, sf_dir, "labels.parquet").filter(~is_held_out(3, 1))
    return QualityModel.fit(docs, labels).keep_good(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines from its documents and update ``n_chars``.

    All rows are kept, even if their text becomes empty. Null sources form their own group, and
    null texts stay null. Input columns ``n_lines`` or ``n_dropped`` are set to those counts.
    """
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    cleaned = remove_boilerplate_lines(docs).withColumn("n_chars", n_chars)
    return cleaned.select(*map(column, docs.columns))


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of near-duplicates, choosing the smallest id (nulls last).

    Null, empty and blank texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs, shingle=3, radius=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose own text overlaps with the benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, read_dataset(spark, sf_dir, "benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share, and assign a document order.

    Null sources form their own group, and texts without words are dropped. The columns ``epoch``
    and ``mix_offset`` are added or replaced.
    """
    return build_training_mix(docs).documents()


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``. Reusing an ``output_dir`` skips completed stages."""
    work_dir = output_dir or new_scratch_path(spark, "corpus")
    docs, *other_inputs = (
        read_dataset(spark, sf_dir, f"{table}.parquet")
        for table in ("documents", "labels", "benchmark")
    )
    claim_folder(spark, work_dir, " ".join(map(describe_input, [docs, *other_inputs])))
    for name, stage in STAGES:
        write_once(
            spark,
            join_path(work_dir, name),
            lambda path: stage(spark, docs, sf_dir).write.parquet(path),
        )
        docs = read_dataset(spark, work_dir, name)
    return docs
