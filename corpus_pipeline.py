"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory containing the ratings and the
benchmark. Its output is written to Parquet and read back as the next stage's `docs`, so losing an executor recomputes
at most part of one stage. Every stage except the last preserves its input columns, and all accept empty input.

Unless the session already configures an Arrow batch size, the stages set it to 4 MB and `run` unsets it on exit.
Batches of 10,000 full documents would use too much off-heap memory on the executors.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from newsdrift.llm.decontamination import drop_contaminated
from newsdrift.llm.frames import repartition_if_small
from newsdrift.llm.near_duplicates import drop_near_duplicates
from newsdrift.llm.packing import place_pieces
from newsdrift.llm.quality import fit_ordinal_model, select_by_grade
from newsdrift.llm.queries import GOOD, SEQUENCE_TOKENS, read_ratings, read_table
from newsdrift.llm.secret_scan import redact_documents
from newsdrift.llm.tokens import tokenize_and_chunk
from newsdrift.scratch import new_scratch_path

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows, including duplicates, whose text is null, blank, or more likely poor or toxic than good."""
    return select_by_grade(
        _prepare_documents(docs),
        fit_ordinal_model(docs, read_ratings(spark, sf_dir)),
        GOOD,
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster. Null ids are dropped."""
    return drop_near_duplicates(_prepare_documents(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Rows with null text are kept."""
    return drop_contaminated(
        _prepare_documents(docs), read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each text and recompute `n_chars` if the column exists. No rows are dropped."""
    redacted = redact_documents(_prepare_documents(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and sequence position. Null text is treated as empty."""
    return place_pieces(
        tokenize_and_chunk(_prepare_documents(docs), SEQUENCE_TOKENS), SEQUENCE_TOKENS
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage writes to `output/NAME`, which must not already exist. `output` defaults to a new directory under
    the session's checkpoint directory.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    original_batch_bytes = spark.conf.get(_ARROW_BATCH_BYTES, None)
    try:
        for name, stage in STAGES:
            stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
            docs = spark.read.parquet(f"{output}/{name}")
    finally:
        if original_batch_bytes is None:
            spark.conf.unset(_ARROW_BATCH_BYTES)
    return docs


def _prepare_documents(docs: DataFrame) -> DataFrame:
    conf = docs.sparkSession.conf
    conf.set(_ARROW_BATCH_BYTES, conf.get(_ARROW_BATCH_BYTES, "4m"))
    return repartition_if_small(docs)
