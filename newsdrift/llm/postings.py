"""Posting lists for one shard of documents, with exact top-k search over clustered blocks.

The blocks follow Bruch, Nardini, Rulli and Venturini (SIGIR 2024), without any of their approximations: no
list is truncated, no summary is pruned, and no bound is scaled down.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from newsdrift.llm.batches import (
    lengths_to_offsets,
    sequence_indices,
    text_slices,
    utf8_bytes,
)

# Terms consist of ASCII letters, digits and any non-ASCII characters.
_IN_TERM = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# Term ids in ascending order (rarer terms have smaller ids), and the weight applied to each term's impact.
Query = tuple[np.ndarray, np.ndarray]


class Postings(NamedTuple):
    """Term `i` occurs in `docs[offsets[i]:offsets[i + 1]]` with frequencies `counts`. `lengths` is per document."""

    terms: pa.Array
    offsets: np.ndarray
    docs: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


class Blocks(NamedTuple):
    """A posting list in blocks of similar `docs`. `summaries[c, b]` is block b's maximum impact for coordinate c."""

    docs: np.ndarray
    block_of: np.ndarray
    coordinates: np.ndarray
    summaries: np.ndarray

    def bounds(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return each block's upper bound on the scores of its documents for these terms."""
        return weights @ self.summaries[np.searchsorted(self.coordinates, terms)]


class TopKResults:
    """A query's running top-k documents, ordered by descending score and then ascending id."""

    def __init__(self, k: int):
        self.k = k
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0, np.int64)

    @property
    def needed(self) -> int:
        """The minimum score that can still enter the top k. A tie with the k-th result goes to the smaller id."""
        return self.scores[-1] if len(self.scores) == self.k else 1

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored documents into the top k. They must not have been offered before."""
        meets_threshold = scores >= self.needed
        if meets_threshold.any():
            ids = np.append(self.ids, ids[meets_threshold])
            scores = np.append(self.scores, scores[meets_threshold])
            top_indices = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[top_indices], scores[top_indices]


def extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all terms of the texts in order, with A-Z lower-cased, and the offsets of each text's terms."""
    data, offsets = utf8_bytes(texts)
    is_term_byte = _IN_TERM.take(data)
    edges = np.flatnonzero(np.diff(is_term_byte, prepend=False))
    starts = edges[::2]
    term_offsets = lengths_to_offsets(edges[1::2] - edges[::2]).astype(np.int32)
    terms = pa.StringArray.from_buffers(
        len(starts),
        pa.py_buffer(term_offsets),
        pa.py_buffer(_LOWER_CASE.take(data[is_term_byte])),
    )
    return terms, np.searchsorted(starts, offsets)


def build_postings(texts: pa.Array) -> Postings:
    """Build the posting lists for at least one and at most 65,536 texts."""
    vocabularies, parts, n_terms = [], [], 0
    for rows in text_slices(texts):
        terms, offsets = extract_terms(texts[rows])
        encoded = terms.dictionary_encode()
        term_ids = encoded.indices.to_numpy().astype(np.int64) + n_terms
        pairs, counts = np.unique(
            term_ids << 16 | sequence_indices(offsets) + rows.start, return_counts=True
        )
        term_ids = (pairs >> 16).astype(np.int32)
        docs = pairs.astype(np.uint16)
        parts.append((term_ids, docs, counts.astype(np.int32), np.diff(offsets)))
        vocabularies.append(encoded.dictionary)
        n_terms += len(encoded.dictionary)
    term_ids, docs, counts, lengths = map(np.concatenate, zip(*parts))
    merged = pa.concat_arrays(vocabularies).dictionary_encode()
    term_ids = merged.indices.to_numpy().take(term_ids)
    by_term = np.argsort(term_ids, kind="stable")
    return Postings(
        merged.dictionary,
        lengths_to_offsets(np.bincount(term_ids)),
        docs[by_term],
        counts[by_term],
        lengths,
    )


def cluster_into_blocks(
    impacts: np.ndarray,
    docs: np.ndarray,
    coordinates: np.ndarray,
    scale: np.ndarray,
    block_size: int,
) -> Blocks:
    """Use every `block_size`-th document of a posting list as a cluster centre, and assign the rest to the nearest.

    Distances are computed on the documents' impacts for the `coordinates`, each multiplied by its term's `scale`.
    """
    vectors = impacts[np.ix_(coordinates, docs)]
    points = vectors.T * scale[coordinates]
    centres = points[::block_size]
    nearest = np.argmax(
        points @ centres.T - (centres * centres).sum(axis=1) / 2, axis=1
    )
    by_block = np.argsort(nearest, kind="stable")
    is_block_start = np.diff(nearest[by_block], prepend=-1) > 0
    summaries = np.maximum.reduceat(
        vectors[:, by_block], np.flatnonzero(is_block_start), axis=1
    )
    return Blocks(
        docs[by_block],
        np.cumsum(is_block_start) - 1,
        coordinates,
        summaries.astype(np.int64),
    )


def search_blocks(
    impacts: np.ndarray,
    ids: np.ndarray,
    queries: Sequence[Query],
    results: Sequence[TopKResults],
    scale: np.ndarray,
    block_size: int,
) -> int:
    """Update each query's top-k `results` with every document that may qualify. Returns the number of scores computed.

    `impacts` has a row per term, rarest first, and a column per id. Posting lists are traversed in that order. A
    query scores or prunes a document in the first list that contains it, so later lists only need the remaining
    terms. A list is skipped if these cannot reach the top-k threshold, and a block is skipped if its summary cannot.
    """
    max_impacts = impacts.max(axis=1).astype(np.int64)
    queries_by_term = defaultdict(list)
    for query_idx, (terms, weights) in enumerate(queries):
        upper_bound = np.cumsum((weights * max_impacts[terms])[::-1])[::-1]
        for pos in np.flatnonzero(max_impacts[terms]).tolist():
            queries_by_term[terms[pos]].append(
                (query_idx, upper_bound[pos], terms[pos:], weights[pos:])
            )

    unvisited = np.ones((len(queries), len(ids)), bool)
    n_scored = 0
    for term in sorted(queries_by_term):
        docs = np.flatnonzero(impacts[term])
        active_queries = [
            (query_idx, terms, weights)
            for query_idx, upper_bound, terms, weights in queries_by_term[term]
            if upper_bound >= results[query_idx].needed
            and unvisited[query_idx, docs].any()
        ]
        if not active_queries:
            continue
        coordinates = np.unique(
            np.concatenate([terms for _, terms, _ in active_queries])
        )
        blocks = cluster_into_blocks(impacts, docs, coordinates, scale, block_size)
        for query_idx, terms, weights in active_queries:
            meets_threshold = blocks.bounds(terms, weights) >= results[query_idx].needed
            candidates = blocks.docs[
                meets_threshold[blocks.block_of] & unvisited[query_idx, blocks.docs]
            ]
            results[query_idx].offer(
                ids[candidates],
                weights @ impacts[np.ix_(terms, candidates)].astype(np.int64),
            )
            unvisited[query_idx, docs] = False
            n_scored += len(candidates)
    return n_scored
