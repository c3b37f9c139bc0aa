"""Exact top-k search with integer BM25 scores over posting lists clustered into blocks.

The index is sharded by document as rows are read, so sharding needs no shuffle and very common terms cause no skew.
Queries are broadcast to the shards in size-bounded batches. Within a shard, each posting list is clustered into
blocks of similar documents, each summarized by its element-wise maximum. A block is pruned only if this upper bound
proves that none of its documents can reach the top k. Each task keeps every query's k-th best score as a threshold
across shards, and only its top k rows per query are shuffled.

Exact block summaries over the full vocabulary would be hundreds of times larger than the postings. Instead, the task
that searches a shard builds a list's blocks once for all queries that need it, using only those queries' terms.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    broadcast,
    col,
    desc,
    inline,
    lit,
    octet_length,
    row_number,
)

from newsdrift.llm.batches import (
    list_array,
    lengths_to_offsets,
    sequence_indices,
    release_memory,
    split_batches,
)
from newsdrift.llm.frames import deduplicate_by_key
from newsdrift.llm.postings import (
    TopKResults,
    Postings,
    Query,
    build_postings,
    search_blocks,
    extract_terms,
)
from newsdrift.scratch import materialize

SHARD_DOCS = 8192
SHARD_BYTES = 32 * 2**20
BLOCK_DOCS = 4
# Maximum query text per broadcast batch. A query that exceeds it is broadcast on its own.
BATCH_BYTES = 2 * 2**20

# Maximum number of cells in the term-by-document impact matrix that a task builds for a query group.
_MAX_CELLS = 2**25
_GROUP_TERMS = 4096
_GROUP_QUERIES = 1024
_QUERY_OVERHEAD_BYTES = 32

_SHARD_SCHEMA = "ids array<long>, lengths array<long>, terms array<string>, holders array<int>, docs binary, counts binary"
_HIT_SCHEMA = "item_id long, doc_id long, score long"


class LexicalIndex(NamedTuple):
    """An inverted index with one row per shard, plus the counts of non-empty documents and of term occurrences."""

    shards: DataFrame
    n_docs: int
    n_terms: int


class Bm25(NamedTuple):
    """BM25 in integer arithmetic, so sums are order-independent. `k1` is given in tenths and `b` in percent."""

    k1_tenths: int = 8
    b_percent: int = 75

    def weight(self, doc_freq: int, n_docs: int) -> int:
        """Return a term's inverse document frequency (IDF) in thousandths."""
        return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))

    def relative_lengths(
        self, lengths: np.ndarray, n_docs: int, n_terms: int
    ) -> np.ndarray:
        """Return each document's length normalization factor, `1 - b + b * length / mean_length`, in percent."""
        return np.array(
            [
                100 - self.b_percent + self.b_percent * n * n_docs // n_terms
                for n in lengths.tolist()
            ]
        )

    def impacts(
        self, term_freqs: np.ndarray, relative_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the saturated term frequencies in millionths. They are exactly representable as float32."""
        term_freqs = term_freqs.astype(np.int64)
        return (
            10**9
            * term_freqs
            // (1000 * term_freqs + self.k1_tenths * relative_lengths)
        )


class _QueryGroup(NamedTuple):
    """Queries that are searched together, with their `terms` sorted rarest first and the matching IDF `weights`."""

    item_ids: list[int]
    queries: list[Query]
    terms: pa.Array
    weights: np.ndarray


def build_lexical_index(docs: DataFrame, shard_docs: int = SHARD_DOCS) -> LexicalIndex:
    """Build a reusable inverted index over all terms in each document's full `text`.

    A term is a maximal run of ASCII letters, digits and non-ASCII characters; only A-Z are lowercased. Null and
    empty texts have no terms and do not count as documents. Rows with a null `doc_id` are dropped, and the rest are
    deduplicated by `doc_id`, keeping the greatest text. Other columns are ignored. Empty input gives an empty
    index.
    """
    if not 0 < shard_docs <= 2**16:
        raise ValueError("A shard holds from 1 to 65,536 documents")
    unique_docs = deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), "text"), "doc_id", "text"
    )
    n_docs = F.sum(F.size(F.filter("lengths", lambda length: length > 0)))
    n_terms = F.sum(
        aggregate("lengths", lit(0).cast("long"), lambda acc, length: acc + length)
    )
    totals = Observation()
    shards = unique_docs.mapInArrow(partial(_index_shards, shard_docs), _SHARD_SCHEMA)
    shards = materialize(
        shards.observe(totals, n_docs.alias("n_docs"), n_terms.alias("n_terms"))
    )
    return LexicalIndex(shards, totals.get["n_docs"] or 0, totals.get["n_terms"] or 0)


def ranked_search(
    index: LexicalIndex,
    queries: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    block_docs: int = BLOCK_DOCS,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return the top k documents per query (`item_id`, `text`) as `item_id`, 1-based `rank`, `doc_id` and `score`.

    Every occurrence of a query term counts, regardless of query length. Only positive scores are ranked, and ties go
    to the smaller `doc_id`. A query that is null, empty or matches no document returns no rows, and an empty index
    or query table gives an empty result. IDs and other columns are handled as in `build_lexical_index`. Block and
    batch sizes do not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    hits = [spark.createDataFrame([], _HIT_SCHEMA).limit(0)]
    for batch in _iter_query_batches(queries, batch_bytes) if index.n_docs else []:
        weights = _term_weights(
            index, {term for terms in batch.values() for term in terms}, scoring
        )
        # Use plain tuples, because a broadcast does not ship this package's classes to the executors.
        groups_bc = spark.sparkContext.broadcast(
            [tuple(group) for group in _iter_query_groups(batch, weights)]
        )
        search = partial(
            _search_shards,
            groups_bc,
            k,
            scoring,
            block_docs,
            (index.n_docs, index.n_terms),
        )
        hits.append(materialize(index.shards.mapInArrow(search, _HIT_SCHEMA)))
        groups_bc.unpersist()
    rank = (
        row_number()
        .over(Window.partitionBy("item_id").orderBy(desc("score"), "doc_id"))
        .alias("rank")
    )
    return (
        reduce(DataFrame.union, hits)
        .select("item_id", rank, "doc_id", "score")
        .filter(col("rank") <= k)
    )


def _index_shards(
    shard_docs: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, n_docs, n_bytes = [], 0, 0
    for batch in split_batches(batches):
        while len(batch):
            chunk = batch[: shard_docs - n_docs]
            batch = batch[shard_docs - n_docs :]
            buffer.append(chunk)
            n_docs = n_docs + len(chunk)
            n_bytes = n_bytes + chunk.nbytes
            if n_docs == shard_docs or n_bytes >= SHARD_BYTES:
                yield _build_shard_row(buffer)
                buffer, n_docs, n_bytes = [], 0, 0
    if buffer:
        yield _build_shard_row(buffer)
    release_memory()


def _build_shard_row(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    ids, texts = (
        pa.concat_arrays([batch[name] for batch in batches])
        for name in ("doc_id", "text")
    )
    terms, offsets, docs, counts, lengths = build_postings(texts)
    array_columns = {
        "ids": ids,
        "lengths": lengths,
        "terms": terms,
        "holders": np.diff(offsets).astype(np.int32),
    }
    binary_columns = {
        "docs": docs,
        "counts": counts.astype(np.min_scalar_type(counts.max(initial=0))),
    }
    return pa.record_batch(
        {
            name: list_array(values, [0, len(values)])
            for name, values in array_columns.items()
        }
        | {name: [values.tobytes()] for name, values in binary_columns.items()}
    )


def _read_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, Postings]]:
    for batch in batches:
        for ids, lengths, terms, doc_freqs, docs, counts in zip(*batch.columns):
            docs = np.frombuffer(docs.as_buffer(), np.uint16)
            counts = counts.as_buffer()
            if len(docs):
                counts = np.frombuffer(counts, f"u{len(counts) // len(docs)}")
                offsets = lengths_to_offsets(doc_freqs.values.to_numpy())
                yield ids.values.to_numpy(), Postings(
                    terms.values, offsets, docs, counts, lengths.values.to_numpy()
                )


def _iter_query_batches(
    queries: DataFrame, batch_bytes: int
) -> Iterator[dict[int, Counter]]:
    """Yield each query's term counts, keyed by `item_id`, in size-bounded batches."""
    queries = deduplicate_by_key(
        queries.select(col("item_id").cast("long"), "text"), "item_id", "text"
    ).dropna()
    queries = queries.withColumn("size", octet_length("text") + _QUERY_OVERHEAD_BYTES)
    n_partitions = (queries.agg(F.sum("size")).first()[0] or 0) // batch_bytes + 1
    texts, n_bytes = {}, 0
    for item_id, text, size in queries.repartition(n_partitions).toLocalIterator():
        if texts and n_bytes + size > batch_bytes:
            yield _count_terms(texts)
            texts, n_bytes = {}, 0
        texts[item_id] = text
        n_bytes += size
    if texts:
        yield _count_terms(texts)


def _count_terms(texts: dict[int, str]) -> dict[int, Counter]:
    terms, offsets = extract_terms(pa.array(texts.values(), pa.string()))
    return {
        item_id: Counter(terms[start:end].to_pylist())
        for item_id, (start, end) in zip(texts, pairwise(offsets))
    }


def _term_weights(
    index: LexicalIndex, terms: Iterable[str], scoring: Bm25
) -> dict[str, int]:
    """Return the corpus-wide IDF weight of each term, omitting terms that are not in the index."""
    query_terms = index.shards.sparkSession.createDataFrame(
        pa.table({"terms": pa.array(list(terms), pa.string())})
    )
    matched = index.shards.select(inline(arrays_zip("terms", "holders"))).join(
        broadcast(query_terms), "terms"
    )
    return {
        term: scoring.weight(n, index.n_docs)
        for term, n in matched.groupBy("terms").sum("holders").collect()
    }


def _iter_query_groups(
    batch: dict[int, Counter], weights: dict[str, int]
) -> Iterator[_QueryGroup]:
    group, vocabulary = {}, set()
    for item_id, term_counts in batch.items():
        scoring_terms = {
            term: n for term, n in term_counts.items() if weights.get(term)
        }
        n_terms = len(vocabulary) + sum(
            term not in vocabulary for term in scoring_terms
        )
        if group and (n_terms > _GROUP_TERMS or len(group) == _GROUP_QUERIES):
            yield _build_query_group(group, vocabulary, weights)
            group, vocabulary = {}, set()
        if scoring_terms:
            group[item_id] = scoring_terms
            vocabulary.update(scoring_terms)
    if group:
        yield _build_query_group(group, vocabulary, weights)


def _build_query_group(
    group: dict[int, dict[str, int]], vocabulary: set[str], weights: dict[str, int]
) -> _QueryGroup:
    terms = sorted(vocabulary, key=lambda term: (-weights[term], term))
    term_ids = {term: term_id for term_id, term in enumerate(terms)}
    weighted = (
        sorted((term_ids[term], n * weights[term]) for term, n in counts.items())
        for counts in group.values()
    )
    queries = [tuple(np.array(pairs, np.int64).T.copy()) for pairs in weighted]
    return _QueryGroup(
        list(group),
        queries,
        pa.array(terms),
        np.array([weights[term] for term in terms], np.float32),
    )


def _search_shards(
    sent: Broadcast,
    k: int,
    scoring: Bm25,
    block_docs: int,
    totals: tuple,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    groups = [_QueryGroup(*group) for group in sent.value]
    top_k = {item_id: TopKResults(k) for group in groups for item_id in group.item_ids}
    for ids, postings in _read_shards(batches):
        relative_lengths = scoring.relative_lengths(postings.lengths, *totals)
        for group in groups:
            term_ids, docs, counts = _get_postings(group.terms, postings)
            posting_impacts = scoring.impacts(counts, relative_lengths[docs])
            results = [top_k[item_id] for item_id in group.item_ids]
            chunk_size = max(_MAX_CELLS // len(group.terms), 1)
            for start in range(0, len(ids), chunk_size):
                chunk_doc_ids = ids[start : start + chunk_size]
                in_chunk = docs // chunk_size == start // chunk_size
                impacts = np.zeros((len(group.terms), len(chunk_doc_ids)), np.float32)
                impacts[term_ids[in_chunk], docs[in_chunk] - start] = posting_impacts[
                    in_chunk
                ]
                search_blocks(
                    impacts,
                    chunk_doc_ids,
                    group.queries,
                    results,
                    group.weights,
                    block_docs,
                )
    if top_k:
        item_ids = np.repeat(
            list(top_k), [len(result.ids) for result in top_k.values()]
        )
        doc_ids, scores = map(
            np.concatenate,
            zip(*((result.ids, result.scores) for result in top_k.values())),
        )
        yield pa.record_batch({"item_id": item_ids, "doc_id": doc_ids, "score": scores})
    release_memory()


def _get_postings(
    query_terms: pa.Array, postings: Postings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the matching postings as parallel arrays: index into `query_terms`, document index and term frequency."""
    term_ids = (
        pc.index_in(postings.terms, query_terms.cast(postings.terms.type))
        .fill_null(-1)
        .to_numpy()
    )
    matched = np.flatnonzero(term_ids >= 0)
    offsets = lengths_to_offsets(np.diff(postings.offsets)[matched])
    list_indices = sequence_indices(offsets)
    positions = (
        np.arange(offsets[-1])
        + (postings.offsets[matched] - offsets[:-1])[list_indices]
    )
    return (
        term_ids[matched][list_indices],
        postings.docs[positions].astype(np.int32),
        postings.counts[positions],
    )
