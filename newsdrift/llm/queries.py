"""Queries that run each corpus operator, with its production settings, on a full table in a data directory.

The directory contains `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic), `benchmark` (item_id, text),
`embeddings` (vec_id, embedding) and `pages` (page_id, url), each stored as `NAME.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    when,
    xxhash64,
)

from newsdrift.llm import (
    decontamination,
    language,
    lm_scoring,
    packing,
    quality,
    search,
    secret_scan,
    sharding,
)
from newsdrift.llm.exact_duplicates import find_duplicate_groups
from newsdrift.llm.frames import repartition_if_small
from newsdrift.llm.lexical_search import build_lexical_index, ranked_search
from newsdrift.llm.near_duplicates import duplicate_classes
from newsdrift.llm.tokens import tokenize_and_chunk
from newsdrift.llm.url_filter import (
    Rule,
    fit_url_model,
    classify_urls,
    match_longest_rule,
)

TOXIC, POOR, GOOD = 0, 1, 2
SEQUENCE_TOKENS = 2048
SHARDS = 16

URL_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the two flags in `labels` into one `grade`: toxic, poor or good, or null if a required flag is missing."""
    non_toxic_grade = when(col("quality") == 0, POOR).when(col("quality") == 1, GOOD)
    grade = when(col("toxic") == 1, TOXIC).when(col("toxic") == 0, non_toxic_grade)
    return read_table(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, its probability of being good, and the resulting keep flag."""
    docs = read_table(spark, data_dir, "documents")
    return quality.grade_documents(
        repartition_if_small(docs),
        quality.fit_ordinal_model(docs, read_ratings(spark, data_dir)),
        GOOD,
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for every 100th embedding, quantizing to steps of 1/1024."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantize("embedding", 1024).alias("vector")
    )
    return search.top_k(
        search.build_index(vectors), vectors.filter(col("vec_id") % 100 == 0), k=10
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is the copy to keep."""
    return duplicate_classes(_read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked. URLs that match a rule are the training data for classifying the rest."""
    pages = read_table(spark, data_dir, "pages")
    labelled = pages.select(
        "url",
        (match_longest_rule("url", URL_RULES)["verdict"] == "block").alias("blocked"),
    )
    return classify_urls(pages, fit_url_model(labelled), URL_RULES)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document, with their positions."""
    return decontamination.benchmark_matches(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packed sequence and offset of each document chunk, with a checksum in place of its token ids."""
    chunks = tokenize_and_chunk(_read_documents(spark, data_dir), SEQUENCE_TOKENS)
    return packing.place_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size (UTF-8 bytes plus a separator) and text checksum.

    `law` is the balancing criterion, here the row count per shard. `grown_shard` is always null: with bounded loads,
    a document's id alone does not determine its assignment after a shard is added.
    """
    text = coalesce("text", lit("")).cast("binary")
    digests = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        xxhash64(text).alias("text_hash"),
    )
    assigned = sharding.assign_shards(
        digests, sharding.HashRing(SHARDS), key="text_hash"
    )
    return assigned.drop("text_hash").withColumn("grown_shard", lit(None).cast("int"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    prediction = language.fit_language_filters(docs.filter(~held_out)).identify("text")
    return docs.select("doc_id", prediction.alias("found")).select(
        "doc_id", held_out.alias("held_out"), "found.*"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's plaintext secret counts by kind, a digest of those spans, and all spans as `kind:start:end`.

    A plaintext span covers the full regex match, so an assignment's span starts at the key name.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.scan_documents(
        _read_documents(spark, data_dir), with_names=True
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PLAIN_KINDS
        ),
        sha2(format_spans(filter_spans(*secret_scan.PLAIN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under unigram and maximum-entropy models. A fifth is held out from both."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(1, of=5)
    model = lm_scoring.fit_language_model(docs.filter(~held_out))
    return lm_scoring.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def best_matching_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    index = build_lexical_index(_read_documents(spark, data_dir))
    return ranked_search(index, read_table(spark, data_dir, "benchmark"), k=10)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and text digest. The largest id in each group is marked as kept."""
    digest = sha2(coalesce("text", lit("")), 256)
    docs = read_table(spark, data_dir, "documents").withColumn("text_sha256", digest)
    return find_duplicate_groups(docs, keep="largest", carry=["text_sha256"])


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
