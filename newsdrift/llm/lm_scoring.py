"""Train a maximum-entropy language model (see `maxent`) on a corpus and score documents with it.

Texts are tokenized on ASCII whitespace, with A-Z lowercased and an end token appended. For token count `c`, total
training tokens `N` and distinct training tokens `V`, a token's unigram probability is
`(c + 0.5) / (N + 0.5 * (V + 1))`. Context adjusts the probability of the token's leaf in the class tree. Tokens in
a leaf share it in proportion to their unigram probabilities, so every token in the corpus keeps its own count.

Context features use the hash of each token's text, and very long tokens are replaced by their digest. Tasks hold only
the most frequent tokens; all others map to a leaf through a hashed class. Counts for these rare tokens are looked up
with a join. The few that are common in the scored texts use a separate broadcast join, to avoid skew from hot keys.
"""

import hashlib
import math
import pickle
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from newsdrift.llm import maxent
from newsdrift.llm.batches import (
    list_array,
    lengths_to_offsets,
    release_memory,
    split_batches,
    utf8_bytes,
    word_hashes,
)
from newsdrift.scratch import materialize

# Cannot collide with a real token, because tokenization lowercases A-Z.
END_TOKEN = "END"

_BATCH_BYTES = 2**22
_MAX_WORD_BYTES = 64
# Sampling rate (one text in N) for detecting hot tokens, and the maximum number of hot tokens.
_PROBE_EVERY, _MAX_HOT_TOKENS = 16, 4096
# The number of hashed classes scales with the rare tokens, capped so that the class tree fits in task memory.
_CLASSES_PER_RARE_TOKEN = 4
_MAX_HASHED_CLASSES = 2**19
# The weight matrix scales with the distinct token count, up to 64 MB. Each task holds a few copies.
_ROWS_PER_TOKEN = 16
_MIN_HASH_BITS = 18
_MAX_HASH_BITS = 20
# Weight deltas are quantized to int8 multiples of this step for the shuffle, so their sum is order-independent.
_RESOLUTION = 2.0**-5
# Weight chunks per shard for averaging. Keeps each task's input bounded as the number of shards grows.
_CHUNKS_PER_SHARD = 4
# Once the shard count reaches the maximum, shards grow in size instead, which bounds the cost of averaging.
_MIN_SHARDS, _MAX_SHARDS = 2, 8192
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Vocabulary(NamedTuple):
    """The frequent `tokens` with their `counts`, `hashes` and `leaves`. Hashed classes come last in `leaves`."""

    tokens: pa.Array
    counts: np.ndarray
    hashes: np.ndarray
    leaves: np.ndarray

    def encode(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's hash and index into `leaves`. Indices of rare tokens start at `len(self.tokens)`."""
        vocab_size = len(self.tokens)
        ids = (
            pc.index_in(tokens, self.tokens)
            .fill_null(vocab_size)
            .to_numpy()
            .astype(np.int64)
        )
        hashes = np.append(self.hashes, np.uint64(0)).take(ids)
        rare_indices = np.flatnonzero(ids == vocab_size)
        hashes[rare_indices] = _token_hashes(tokens.take(rare_indices))
        ids[rare_indices] += _hashed_classes(
            hashes[rare_indices], len(self.leaves) - vocab_size
        )
        return hashes, ids


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A trained model. `counts` holds the `count` of every training `token`, and `train_tokens` is their sum."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    vocabulary: Vocabulary
    tree: list[maxent.TreeLevel]
    weights: np.ndarray


def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and per-text offsets. A null text yields only the end token."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string()).fill_null("")), END_TOKEN, " "
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    return _hash_long_tokens(tokens.flatten()), lengths_to_offsets(
        tokens.value_lengths().to_numpy()
    )


def fit_language_model(
    docs: DataFrame,
    frequent_tokens: int = 2**17,
    hash_bits: int | None = None,
    syncs: int = 3,
    shard_tokens: int = 2_000_000,
) -> LanguageModel:
    """Train for one epoch of gradient descent on the full `text` of every row, including duplicates.

    Rows are hash-partitioned by ID and text into shards of about `shard_tokens`, which are trained in `syncs` rounds.
    All shards in a round start from the same weights, and their deltas are then averaged, weighted by how often each
    shard used a weight (McDonald, Hall and Mann, 2010). The model does not depend on the input partitioning. It has
    `2 ** hash_bits` rows of weights, by default from 2 ** 18 to 2 ** 20 depending on the number of distinct tokens.
    Tasks hold the `frequent_tokens` most frequent tokens in memory. Other columns are ignored.
    """
    docs = docs.select(xxhash64("doc_id", "text").alias("draw"), "text")
    counts = materialize(_token_counts(docs))
    n_tokens, n_distinct = counts.agg(zeroifnull(F.sum("count")), count("*")).first()
    vocabulary, tree = _build_vocabulary_and_tree(counts, n_distinct, frequent_tokens)
    if hash_bits is None:
        hash_bits = min(
            max((_ROWS_PER_TOKEN * n_distinct).bit_length(), _MIN_HASH_BITS),
            _MAX_HASH_BITS,
        )

    weights = np.zeros((2**hash_bits, maxent.BRANCHES), np.float16)
    use_counts = np.zeros(2**hash_bits, np.int64)
    n_shards = min(
        max(math.ceil(n_tokens / syncs / shard_tokens), _MIN_SHARDS), _MAX_SHARDS
    )
    bucket = pmod("draw", lit(n_shards * syncs))
    spark = docs.sparkSession
    vocab_bc = _broadcast_compressed(spark, tree, *vocabulary)
    for sync_round in range(syncs):
        shards = docs.filter(bucket % syncs == sync_round).repartitionById(
            n_shards, (bucket / syncs).cast("int")
        )
        state_bc = _broadcast_compressed(spark, weights, use_counts)
        with _eager_shuffle_cleanup(spark):
            _train_and_average(
                shards, n_shards, vocab_bc, state_bc, weights, use_counts
            )
        state_bc.destroy()
    vocab_bc.destroy()
    return LanguageModel(counts, n_tokens, n_distinct, vocabulary, tree, weights)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for every row, including duplicates.

    `n_known` counts the tokens seen in training. The scores are the log10 probabilities of the full text under the
    unigram model and the full model; both are 0 if the training data was empty. A null text is treated as empty
    and has one token. Other columns are ignored.
    """
    model_bc = _broadcast_compressed(
        docs.sparkSession, model.tree, model.weights, *model.vocabulary
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, weights, *vocab_fields = _decompress_broadcast(model_bc)
        scorer = maxent.Scorer(tree, weights)
        vocabulary = Vocabulary(*vocab_fields)
        # Score rare tokens as unseen here; the join below corrects for those seen in training.
        log_counts = np.log10(np.append(vocabulary.counts, 0) + 0.5)
        for batch in split_batches(batches, _BATCH_BYTES):
            tokens, offsets = tokenize(batch["text"])
            hashes, token_ids = vocabulary.encode(tokens)
            gains = scorer.gains(
                maxent.context_features(hashes, offsets),
                vocabulary.leaves.take(token_ids),
            )
            rare_indices = np.flatnonzero(token_ids >= len(vocabulary.tokens))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "logs": np.add.reduceat(
                        log_counts.take(token_ids, mode="clip"), offsets[:-1]
                    ),
                    "gain": np.add.reduceat(gains, offsets[:-1]) / math.log(10),
                    "rare": list_array(
                        tokens.take(rare_indices),
                        np.searchsorted(rare_indices, offsets),
                    ),
                }
            )

    schema = "doc_id long, n_tokens long, logs double, gain double, rare array<string>"
    scored = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        score_partition, schema
    )
    scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
    known_by_row = _with_counts(
        scored.select("row", explode("rare").alias("token")), model.counts
    ).groupBy("row")
    # Sum as decimals so that the result does not depend on the order of addition.
    correction = F.sum(log10(2 * col("count") + 1).cast("decimal(18, 14)")).cast(
        "double"
    )
    scored = scored.withColumn("rare", size("rare")).join(
        known_by_row.agg(count("*").alias("seen"), correction.alias("lift")),
        "row",
        "left",
    )
    log_normalizer = math.log10(model.train_tokens + 0.5 * (model.distinct_tokens + 1))
    base_score = col("logs") + zeroifnull("lift") - col("n_tokens") * log_normalizer
    return scored.select(
        "doc_id",
        "n_tokens",
        (col("n_tokens") - col("rare") + zeroifnull("seen")).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + col("gain")).alias("score"),
    )


def _hash_long_tokens(tokens: pa.Array) -> pa.Array:
    """Replace long tokens with their SHA-256 digest, adding an uppercase prefix to avoid colliding with real tokens."""
    is_long = pc.greater(pc.binary_length(tokens), _MAX_WORD_BYTES)
    digests = [
        f"H{hashlib.sha256(token.as_buffer()).hexdigest()}"
        for token in tokens.filter(is_long)
    ]
    return (
        pc.replace_with_mask(tokens, is_long, pa.array(digests, tokens.type))
        if digests
        else tokens
    )


def _with_counts(tokens: DataFrame, counts: DataFrame) -> DataFrame:
    """Inner-join (`row`, `token`) pairs to their training `count`, broadcasting hot keys to avoid skew."""
    sample_counts = (
        tokens.filter(pmod(F.hash("row"), lit(_PROBE_EVERY)) == 0)
        .groupBy("token")
        .count()
    )
    hot_keys = tokens.sparkSession.createDataFrame(
        _most_frequent_tokens(sample_counts, _MAX_HOT_TOKENS).select(["token"]),
        "token string",
    )
    hot_counts = counts.join(F.broadcast(hot_keys), "token")
    non_skewed = tokens.join(F.broadcast(hot_keys), "token", "left_anti").join(
        counts.hint("shuffle_hash"), "token"
    )
    return non_skewed.union(tokens.join(F.broadcast(hot_counts), "token"))


def _broadcast_compressed(spark: SparkSession, *values: object) -> Broadcast:
    """Compress and broadcast the values, because every executor keeps a copy of each broadcast on disk.

    Each array is compressed directly from its buffer, so the only extra copy on the driver is the compressed one.
    """
    release_memory()
    buffers = []
    pickled = pickle.dumps(
        values, pickle.HIGHEST_PROTOCOL, buffer_callback=buffers.append
    )
    compressed = [
        (pa.compress(buffer.raw(), "zstd", asbytes=True), buffer.raw().nbytes)
        for buffer in buffers
    ]
    return spark.sparkContext.broadcast((pickled, compressed))


def _decompress_broadcast(broadcast: Broadcast) -> tuple:
    release_memory()
    pickled, compressed = broadcast.value
    return pickle.loads(
        pickled,
        buffers=[pa.decompress(data, n_bytes, "zstd") for data, n_bytes in compressed],
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a query's shuffle files when it finishes, instead of waiting for garbage collection."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous)


def _token_hashes(tokens: pa.Array) -> np.ndarray:
    return (
        word_hashes(*utf8_bytes(tokens))[0] if len(tokens) else np.empty(0, np.uint64)
    )


def _hashed_classes(hashes: np.ndarray, n_classes: int) -> np.ndarray:
    return (hashes % np.uint64(n_classes)).astype(np.int64)


def _token_counts(docs: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 8 * _BATCH_BYTES):
            yield pa.record_batch(
                tokenize(batch["text"])[0].value_counts().flatten(),
                names=["token", "count"],
            )

    counts = docs.select("text").mapInArrow(count_partition, "token string, count long")
    return counts.groupBy("token").agg(F.sum("count").alias("count"))


def _most_frequent_tokens(counts: DataFrame, k: int) -> pa.Table:
    """Return the top k tokens by count, prefiltering with a log2 histogram to avoid sending most rows to one task."""
    magnitude = floor(log2("count"))
    min_magnitude = 0
    n_tokens = 0
    for min_magnitude, bin_count in sorted(
        counts.groupBy(magnitude).agg(count("*")).collect(), reverse=True
    ):
        if (n_tokens := n_tokens + bin_count) >= k:
            break
    return (
        counts.filter(magnitude >= min_magnitude)
        .orderBy(desc("count"), "token")
        .limit(k)
        .toArrow()
    )


def _class_masses(rare_counts: DataFrame, n_classes: int) -> np.ndarray:
    """Return each hashed class's smoothed count. Unseen tokens can hash to any, so all share the 0.5 pseudocount."""

    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, column="token"):
            class_ids = _hashed_classes(_token_hashes(batch["token"]), n_classes)
            yield pa.record_batch({"number": class_ids, "count": batch["count"]})

    class_counts = rare_counts.mapInArrow(assign_classes, "number long, count long")
    masses = (
        class_counts.groupBy("number")
        .agg(F.sum(col("count") + 0.5).alias("mass"))
        .toArrow()
    )
    return (
        np.bincount(masses["number"].to_numpy(), masses["mass"].to_numpy(), n_classes)
        + 0.5 / n_classes
    )


def _build_vocabulary_and_tree(
    counts: DataFrame, n_distinct: int, vocab_size: int
) -> tuple[Vocabulary, list[maxent.TreeLevel]]:
    """Build the vocabulary and class tree, with one leaf per frequent token or hashed class, ordered by frequency."""
    top_tokens = _most_frequent_tokens(counts, vocab_size)
    tokens = top_tokens["token"].combine_chunks()
    token_counts = top_tokens["count"].to_numpy()
    vocab_tokens = counts.sparkSession.createDataFrame(
        pa.table({"token": tokens}), "token string"
    )
    rare_counts = counts.join(F.broadcast(vocab_tokens), "token", "left_anti")
    n_classes = min(
        max(_CLASSES_PER_RARE_TOKEN * (n_distinct - len(tokens)), 1),
        _MAX_HASHED_CLASSES,
    )
    masses = np.append(token_counts + 0.5, _class_masses(rare_counts, n_classes))
    order = np.argsort(-masses, kind="stable")
    leaves = np.empty(len(masses), np.int64)
    leaves[order] = np.arange(len(masses))
    vocabulary = Vocabulary(tokens, token_counts, _token_hashes(tokens), leaves)
    return vocabulary, maxent.build_class_tree(masses[order])


def _train_and_average(
    shards: DataFrame,
    n_shards: int,
    vocab_bc: Broadcast,
    state_bc: Broadcast,
    global_weights: np.ndarray,
    global_use_counts: np.ndarray,
) -> None:
    """Train each partition independently, then add the mean deltas and use counts to the global arrays in place."""
    n_chunks = min(
        _CHUNKS_PER_SHARD * 2 ** n_shards.bit_length(), len(global_use_counts)
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (tree, *vocab_fields), (weights, use_counts) = _decompress_broadcast(
            vocab_bc
        ), _decompress_broadcast(state_bc)
        learner = maxent.Learner(tree, weights, use_counts)
        vocabulary = Vocabulary(*vocab_fields)
        for batch in split_batches(batches, _BATCH_BYTES):
            tokens, offsets = tokenize(batch["text"])
            hashes, token_ids = vocabulary.encode(tokens)
            # Shuffle the examples, because a minibatch from one document would bias the weights toward its topic.
            order = np.random.default_rng(0).permutation(len(token_ids))
            features = maxent.context_features(hashes, offsets)
            learner.learn(
                features.take(order, axis=1), vocabulary.leaves.take(token_ids[order])
            )
        deltas = learner.weights
        deltas -= weights
        deltas /= _RESOLUTION
        deltas = np.rint(deltas, out=deltas).clip(-127, 127, out=deltas).astype(np.int8)
        updates = {
            "changes": deltas,
            "uses": (learner.uses - use_counts).astype(np.int32),
        }
        chunks = {
            name: [chunk.tobytes() for chunk in np.split(values, n_chunks)]
            for name, values in updates.items()
        }
        yield pa.record_batch({"chunk": range(n_chunks), **chunks})

    def average_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted_sum = n_uses = 0
        for batch in batches:
            for deltas, counts in zip(
                batch["changes"].to_pylist(), batch["uses"].to_pylist()
            ):
                counts = np.frombuffer(counts, np.int32).astype(np.int64)[:, None]
                weighted_sum += (
                    np.frombuffer(deltas, np.int8).reshape(len(counts), -1) * counts
                )
                n_uses += counts
        mean = (weighted_sum * _RESOLUTION / n_uses.clip(1)).astype(np.float16)
        yield pa.record_batch(
            {
                "chunk": batch["chunk"][:1],
                "changes": [mean.tobytes()],
                "uses": [n_uses.tobytes()],
            }
        )

    schema = "chunk long, changes binary, uses binary"
    shard_updates = (
        shards.sortWithinPartitions("draw")
        .select("text")
        .mapInArrow(train_partition, schema)
    )
    for row in (
        shard_updates.groupBy("chunk").applyInArrow(average_deltas, schema).collect()
    ):
        global_weights.reshape(n_chunks, -1)[row.chunk] += np.frombuffer(
            row.changes, np.float16
        )
        global_use_counts.reshape(n_chunks, -1)[row.chunk] += (
            np.frombuffer(row.uses, np.int64) // n_shards
        )
