"""Near-duplicate detection with Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Each text is represented as a sequence of shingles: n-grams of lower-cased words, split on whitespace and around the
characters of scripts that use no spaces. The similarity of two texts is `m / (a + b - m)`, where `a` and `b` are
their shingle counts and `m` is the number of matches in the best alignment. It equals the Jaccard similarity for
texts that were edited in place, and is lower for texts whose passages were reordered.

1. Deduplicate texts with identical word sequences.
2. Compute sketches. Each one samples the smallest shingles under one hash function, labelled with their occurrence
   number and kept in text order. Texts with an equal sketch share an LSH bucket.
3. Align every text with the most central text of each of its buckets. This links a group of duplicates of any
   size into a star graph, in a linear number of alignments.
4. Look for missed links in buckets whose other texts span several stars. Prefix filtering on their rarest shingles
   determines exactly which pairs could reach the threshold. Each text is aligned with its best candidates first.
5. Compute the duplicate classes as the connected components of these links, then align all candidate pairs that
   still span different classes. For texts made of boilerplate, even the rarest shingles pair each text with nearly
   all others. Such pairs are prefiltered block against block, by checking whether their shared shingles lie close
   enough for any alignment. The prefilter is quadratic in the number of such texts, but has no false negatives.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    max_by,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    xxhash64,
)

from newsdrift.llm.alignment import TOLERANCE, is_aligned, may_align
from newsdrift.llm.batches import (
    UNSPACED_SCRIPTS,
    combine_hashes,
    list_array,
    mix64,
    lengths_to_offsets,
    sequence_indices,
    ngram_hashes,
    split_batches,
    utf8_bytes,
    word_hashes,
)
from newsdrift.llm.components import connected_components
from newsdrift.llm.frames import (
    broadcast_if_small,
    materialize_compacted,
    salted_join,
    deduplicate_by_key,
    with_group_totals,
)

_SKETCHES_PER_TASK = 100_000
_TEXTS_PER_TASK = 5000
# Up to this many pairs per text, aligning them all is cheaper than prefiltering them in blocks.
_FEW_PARTNERS = 4
_TEXTS_PER_BLOCK, _BYTES_PER_BLOCK = 256, 2**22
_FIRST_UNSPACED_BYTE = UNSPACED_SCRIPTS.encode()[0]
_PAIR_COLUMNS = ("doc_id", "partner", "class_id", "partner_class")
_LOW_32_MASK = np.uint64(2**32 - 1)
_TAKEN = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class OrderMinHash:
    """Near-duplicate detection settings: shingle size, similarity threshold, and the size and number of sketches.

    Texts of similarity `s` share no bucket with probability `(1 - s ** sample_size) ** sketches`. With the
    defaults, this is three in a million at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sample_size: int = 4
    sketches: int = 24

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.sample_size, self.sketches) < 1
        ):
            raise ValueError(
                f"The threshold must lie in (0, 1] and all counts must be positive: {self}"
            )

    def sketch(self, shingles: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return the bucket keys of each shingle sequence. Empty sequences get no keys."""
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        labelled = label_occurrences(shingles, offsets)
        positions = np.arange(len(shingles), dtype=np.uint64)
        padded = np.append(shingles, np.uint64(0))
        keys = np.empty((len(starts), self.sketches), np.uint64)
        for sketch_idx, multiplier in enumerate(
            mix64(np.arange(1, self.sketches + 1, dtype=np.uint64)) | 1
        ):
            # Pack the position into the low 32 bits, so that the minimum also gives the argmin.
            ranks = (labelled * multiplier) & ~_LOW_32_MASK | positions
            sample = np.empty((self.sample_size, len(starts)), np.int64)
            for selected in sample:
                selected[:] = np.minimum(
                    np.minimum.reduceat(ranks, starts) & _LOW_32_MASK, len(shingles)
                )
                ranks[selected[selected < len(shingles)]] = _TAKEN
            key = np.full(len(starts), multiplier)
            for selected in np.sort(sample, axis=0):
                key = combine_hashes(key, padded[selected])
            keys[:, sketch_idx] = key
        return list_array(
            keys.ravel().view(np.int64), lengths_to_offsets(non_empty * self.sketches)
        )


def duplicate_classes(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return one row per `doc_id` with its `class_id`, the smallest id in its connected component of near duplicates.

    `keep` is true for that smallest id. `n_links` counts the distinct texts that the document's text was aligned
    with successfully; not every pair in a class is aligned. Texts shorter than a shingle match only texts with the
    same words; null, empty and blank texts form one class. Texts are compared in full, without truncation. Rows
    with a null id are dropped, and duplicate ids are resolved by keeping the greatest text. Other columns are
    ignored, and empty input returns no rows.
    """
    return _assign_classes(
        deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text"), method
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep the row with the smallest id in each class of `duplicate_classes`, preserving all columns."""
    docs = deduplicate_by_key(docs, "doc_id", "text")
    duplicate_ids = materialize_compacted(
        _assign_classes(docs, method).filter("NOT keep").select("doc_id")
    )
    return docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti").to(
        docs.schema
    )


def label_occurrences(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence number within its text, so that repeated shingles are distinct."""
    keys = combine_hashes(shingles, sequence_indices(offsets).astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    positions = np.arange(len(keys))
    sorted_keys = keys[order]
    run_starts = np.maximum.accumulate(
        np.where(sorted_keys != np.roll(sorted_keys, 1), positions, 0)
    )
    occurrence = np.empty(len(keys), np.uint64)
    occurrence[order] = positions - run_starts + 1
    return mix64(combine_hashes(shingles, occurrence))


def _assign_classes(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    docs = docs.select(col("doc_id").cast("long"), "text")
    sketches = materialize_compacted(
        _compute_sketches(docs, method), _SKETCHES_PER_TASK
    )
    unique_docs = sketches.groupBy("digest", "buckets").agg(
        F.min("doc_id").alias("doc_id")
    )
    unique_docs = materialize_compacted(unique_docs, _SKETCHES_PER_TASK)
    members = materialize_compacted(_bucket_members(unique_docs), _SKETCHES_PER_TASK)
    ids = broadcast_if_small(members.select("doc_id"))
    sequences = materialize_compacted(
        _shingle_sequences(docs.join(ids, "doc_id", "left_semi"), method),
        _TEXTS_PER_TASK,
    )

    entries = materialize_compacted(_with_bucket_centres(members))
    star_links = _verified(
        entries.select("doc_id", "partner", "company"), sequences, method
    )
    rare = materialize_compacted(
        _rare_shingles(
            sequences.join(_find_unresolved_docs(entries, star_links), "doc_id"),
            method.threshold,
        )
    )
    links = star_links.drop("company").union(
        _verified(_best_candidate_pairs(rare), sequences, method)
    )
    components = connected_components(links)
    candidate_pairs = _pairs_across_classes(
        materialize_compacted(_with_class(rare, components)), sequences, method
    )
    cross_class_links = _verified(candidate_pairs, sequences, method)
    if not cross_class_links.isEmpty():
        components = connected_components(
            components.union(cross_class_links.select("class_id", "partner_class"))
        )
        links = links.union(cross_class_links.select("doc_id", "partner"))

    undirected_links = links.select(
        sort_array(array("doc_id", "partner")).alias("ends")
    ).distinct()
    link_counts = (
        undirected_links.select(explode("ends").alias("doc_id"))
        .groupBy("doc_id")
        .count()
    )
    by_digest = (
        _with_class(unique_docs, components)
        .join(link_counts, "doc_id", "left")
        .select("digest", "class_id", "count")
    )
    classes = salted_join(sketches.drop("buckets"), by_digest, "digest", "doc_id")
    return classes.selectExpr(
        "doc_id",
        "class_id",
        "class_id = doc_id AS keep",
        "zeroifnull(count) AS n_links",
    )


def _with_class(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("class_id", coalesce("root", "doc_id")).drop("root")


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lowered = pc.utf8_lower(texts)
    data, offsets = utf8_bytes(lowered)
    if data.max() >= _FIRST_UNSPACED_BYTE:
        data, offsets = utf8_bytes(
            pc.replace_substring_regex(lowered, f"[{UNSPACED_SCRIPTS}]", r" \0 ")
        )
    return word_hashes(data, offsets)


def _compute_sketches(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words, offsets = _words(batch["text"])
            digests = [
                hashlib.blake2b(words[start:end], digest_size=16).digest()
                for start, end in pairwise(offsets)
            ]
            buckets = method.sketch(*ngram_hashes(words, offsets, method.shingle_words))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "digest": digests, "buckets": buckets}
            )

    return docs.mapInArrow(
        sketch_batches, "doc_id long, digest binary, buckets array<long>"
    )


def _shingle_sequences(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, offsets = ngram_hashes(
                *_words(batch["text"]), method.shingle_words
            )
            packed = [shingles[start:end].tobytes() for start, end in pairwise(offsets)]
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": packed})

    return docs.mapInArrow(shingle_batches, "doc_id long, shingles binary")


def _unpack_shingles(packed: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(packed.as_py(), np.uint64)


def _unpack_shingle_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    sequences = [_unpack_shingles(packed) for packed in column]
    return np.concatenate(sequences), lengths_to_offsets(
        [len(sequence) for sequence in sequences]
    )


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the texts that share a bucket, with those `buckets` and their total size as a centrality (`company`)."""
    entries = sketches.select("doc_id", explode("buckets").alias("bucket"))
    shared = with_group_totals(
        entries, "bucket", "doc_id", count("*").alias("size"), having=col("size") > 1
    )
    return shared.groupBy("doc_id").agg(
        collect_list("bucket").alias("buckets"), F.sum("size").alias("company")
    )


def _with_bucket_centres(members: DataFrame) -> DataFrame:
    """Pair each `doc_id` in a `bucket` with the most central text (`partner`) and its centrality (`company`)."""
    entries = members.select("doc_id", "company", explode("buckets").alias("bucket"))
    centre = F.max(struct("company", col("doc_id").alias("partner"))).alias("centre")
    entries = with_group_totals(entries, "bucket", "doc_id", centre)
    return entries.select("bucket", "doc_id", "centre.*").filter("doc_id != partner")


def _find_unresolved_docs(entries: DataFrame, star_links: DataFrame) -> DataFrame:
    """Return the texts in buckets that span several stars. A text's `star` is the most central text it links to."""
    star = max_by("partner", struct("company", "partner")).alias("star")
    with_star = entries.join(star_links.groupBy("doc_id").agg(star), "doc_id", "left")
    with_star = materialize_compacted(
        with_star.select("bucket", "doc_id", coalesce("star", "doc_id").alias("star"))
    )
    has_multiple_stars = (F.min("star") < F.max("star")).alias("mixed")
    unresolved = with_group_totals(
        with_star, "bucket", "doc_id", has_multiple_stars, having=col("mixed")
    )
    return unresolved.groupBy("doc_id").agg(F.min("star").alias("star"))


def _rare_shingles(sequences: DataFrame, threshold: float) -> DataFrame:
    """Return each text's prefix: the shingles that could be the rarest it shares with a near duplicate in the input.

    Two texts share nothing rarer than that shingle, so its rank bounds their match count (Xiao, Wang, Lin and Yu,
    2008). `reach` is the largest partner size for which this bound still meets the threshold.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, column="shingles"):
            shingles, offsets = _unpack_shingle_column(batch["shingles"])
            labelled = list_array(
                label_occurrences(shingles, offsets).view(np.int64), offsets
            )
            yield batch.select(["doc_id", "star"]).append_column("shingles", labelled)

    texts = sequences.mapInArrow(
        label_batches, "doc_id long, star long, shingles array<long>"
    )
    texts = materialize_compacted(
        texts.withColumn("size", size("shingles")), _TEXTS_PER_TASK
    )
    shingles = texts.select(
        "doc_id", "star", "size", explode("shingles").alias("shingle")
    )
    shared = with_group_totals(
        shingles,
        "shingle",
        "doc_id",
        count("*").alias("texts"),
        having=col("texts") > 1,
    )
    max_matches = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("texts"), "shingle")
    )
    max_partner_size = floor(
        max_matches * ((1 + threshold) / threshold + TOLERANCE)
    ) - col("size")
    ranked = shared.select(
        "shingle", "doc_id", "star", "size", max_partner_size.alias("reach")
    )
    return ranked.filter(col("reach") >= col("size") * (threshold - TOLERANCE))


def _best_candidate_pairs(rare: DataFrame) -> DataFrame:
    """For each rare shingle of a text, pair the text with the one that has the greatest `reach` for that shingle."""
    best = F.max(
        struct("reach", (-col("size")).alias("shortness"), "doc_id", "star")
    ).alias("best")
    is_candidate = expr(
        "size <= best.reach AND -best.shortness <= reach AND star != best.star"
    )
    pairs = with_group_totals(rare, "shingle", "doc_id", best).filter(is_candidate)
    return pairs.select("doc_id", col("best.doc_id").alias("partner"))


def _pairs_across_classes(
    rare: DataFrame, sequences: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the cross-class candidate pairs that still need alignment, with both class ids."""
    pairs = materialize_compacted(_pairs_by_rare_shingles(rare).distinct())
    ids = materialize_compacted(
        pairs.select(explode(array("doc_id", "partner")).alias("doc_id")).distinct()
    )
    if pairs.count() <= _FEW_PARTNERS * ids.count():
        return pairs
    return _prefilter_by_alignment(
        pairs,
        sequences.join(broadcast_if_small(ids), "doc_id", "left_semi"),
        method.threshold,
    )


def _prefilter_by_alignment(
    pairs: DataFrame, sequences: DataFrame, threshold: float
) -> DataFrame:
    """Keep the pairs that pass `may_align`. Each text is shuffled once per partner block rather than once per pair."""
    n_texts, n_bytes = sequences.agg(count("*"), F.sum(length("shingles"))).first()
    n_blocks = max(n_texts // _TEXTS_PER_BLOCK, n_bytes // _BYTES_PER_BLOCK) + 1

    def filter_tile(tile_pairs: pa.Table, texts: pa.Table) -> pa.Table:
        indices = (
            pc.index_in(
                tile_pairs[id_col], texts["text_id"].combine_chunks()
            ).to_numpy()
            for id_col in ("doc_id", "partner")
        )
        return tile_pairs.select(_PAIR_COLUMNS).filter(
            may_align(*_unpack_shingle_column(texts["shingles"]), *indices, threshold)
        )

    blocks = [pmod(xxhash64(id_col), lit(n_blocks)) for id_col in ("doc_id", "partner")]
    tile = least(*blocks) * n_blocks + greatest(*blocks)
    tile_text_ids = pairs.select(
        tile.alias("tile"), explode(array("doc_id", "partner")).alias("text_id")
    ).distinct()
    texts = tile_text_ids.join(sequences.toDF("text_id", "shingles"), "text_id")
    tiles = (
        pairs.withColumn("tile", tile).groupBy("tile").cogroup(texts.groupBy("tile"))
    )
    return tiles.applyInArrow(filter_tile, pairs.schema)


def _pairs_by_rare_shingles(rare: DataFrame) -> DataFrame:
    """Pair each text with all smaller texts in other classes that share a rare shingle and meet its `reach` bound.

    Texts are first joined to one aggregate row per class and size, so pairs within a class are never generated.
    """
    partners = rare.filter("reach >= size").selectExpr(
        "shingle",
        "doc_id AS partner",
        "class_id AS partner_class",
        "size AS partner_size",
        "reach AS partner_reach",
    )
    group_keys = ["shingle", "partner_class", "partner_size"]
    groups = partners.groupBy(*group_keys).agg(
        F.max("partner_reach").alias("partner_reach")
    )
    is_candidate = expr(
        "size <= partner_reach AND partner_size <= reach AND class_id != partner_class"
    )
    is_smaller = expr(
        "partner_size < size OR partner_size = size AND partner_class < class_id"
    )
    matched = (
        salted_join(rare, groups, "shingle", "doc_id")
        .filter(is_candidate & is_smaller)
        .drop("partner_reach")
    )
    return (
        matched.join(partners, group_keys).filter(is_candidate).select(*_PAIR_COLUMNS)
    )


def _verified(
    pairs: DataFrame, sequences: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the (`doc_id`, `partner`) pairs whose alignment meets the similarity threshold."""
    schema = pairs.schema

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence_pairs = zip(batch["shingles"], batch["partner_shingles"])
            is_similar = [
                is_aligned(
                    _unpack_shingles(left), _unpack_shingles(right), method.threshold
                )
                for left, right in sequence_pairs
            ]
            yield batch.select(schema.names).filter(pa.array(is_similar, pa.bool_()))

    partners = sequences.toDF("partner", "partner_shingles")
    pairs = salted_join(
        materialize_compacted(pairs.distinct()), partners, "partner", "doc_id"
    ).join(sequences, "doc_id")
    return materialize_compacted(pairs.mapInArrow(verify_batches, schema))
