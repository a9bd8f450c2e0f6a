"""Preparation of a text corpus for training, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the
stage before it kept.  ``run`` writes every stage's result as Parquet into the
shared work folder and reads it back for the next one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm import (decontamination, line_runs, near_duplicates, piece_transducer,
                             toxic_spans)
from procurelens.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below one half."""
    model = toxic_spans.fit_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxic_spans.keep_clean(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of line runs; those that held nothing else go."""
    cleaned = line_runs.remove_repeated_runs(docs)
    emptied = (F.col("n_removed") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return _with_length(cleaned.where(~emptied).drop("n_removed"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of every group of near copies."""
    return near_duplicates.keep_one_of_each_class(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the words they share with benchmark items."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _with_length(decontamination.remove_benchmark_passages(docs, benchmark))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, with a mark that they decode to its text."""
    return piece_transducer.encode_texts(docs, piece_transducer.default_vocabulary())


def _with_length(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with changed texts."""
    if "n_chars" not in docs.columns:
        return docs
    kind = docs.schema["n_chars"].dataType
    return docs.withColumn("n_chars", F.char_length("text").cast(kind))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of a folder and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
