"""Detect benchmark contamination in documents with SimHash (see `simhash`), using only built-in Spark functions.

Words are case-insensitive runs of letters and digits, or single characters in scripts written without spaces.

1. Sliding windows sized to the items advance over each document with a stride of a few words, plus one window of
   each size aligned to the document's end. An item's window is a few words shorter than the item and is indexed at
   every offset, so one always aligns wherever a copy starts. Long items are indexed in parts, and a match on any
   part locates the whole item.
2. An equi-join on fingerprint blocks finds every document window within the Hamming radius of an item window.
3. Each candidate is verified by comparing the whole item with the passage at that position, padded by a few words
   on either side. The similarity is the exact weighted containment of the item's shingles in the padded passage.
   Each shingle occurrence is weighted by its length in characters, so short common words count less.

Each window is fingerprinted once. An index within the size limit is broadcast, so the search runs during the scan;
a larger one uses a salted shuffle join. Only candidate positions are passed downstream, and a second scan fetches
their passages.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_position,
    array_union,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    floor,
    get,
    greatest,
    inline,
    instr,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from newsdrift import limits
from newsdrift.llm.batches import UNSPACED_SCRIPTS
from newsdrift.llm.frames import broadcast_if_small, salted_join
from newsdrift.llm.simhash import (
    BLOCKS,
    block_flip_masks,
    hamming_blocks,
    window_fingerprints,
)
from newsdrift.scratch import materialize

# With longer windows, the generated code would exceed the JVM's method size limit for compilation.
MAX_PART_WORDS = 80

# Windows start every _STRIDE words. The stride doubles for windows longer than _SHORT_WINDOW.
_STRIDE, _SHORT_WINDOW = 4, 24
# Pad passages on both sides, since inserted words can make a copy longer than the item.
_MARGIN_WORDS = 8
_MAX_BROADCAST_BYTES = 16 * 2**20
_SALTS = 16
_NUMBER_PLACEHOLDER = "#"
_MATCH_FIELDS = {
    "first_word": "int",
    "n_words": "int",
    "distance": "int",
    "similarity": "double",
}


@dataclass(frozen=True)
class SimHashSearch:
    """Search parameters: candidates are within Hamming distance `radius`; matches have similarity >= `threshold`."""

    radius: int = 7
    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.radius < 0 or self.shingle_words < 1 or not 0 <= self.threshold <= 1:
            raise ValueError(
                f"Expected a radius from 0, shingles from 1 word and a threshold in [0, 1]: {self}"
            )


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, search: SimHashSearch = SimHashSearch()
) -> DataFrame:
    """Return one row per (`doc_id`, `item_id`) where the document contains that item of `benchmark` (item_id, text).

    Each row describes the most similar match, with ties broken by best alignment and then earliest position:
    `first_word` (zero-based), `n_words`, the Hamming `distance` and the `similarity`. Word-for-word copies are always
    found, regardless of item length; an item shorter than a shingle must appear in full. Null texts and texts with
    no words never match. Documents are not truncated. Rows with the same id, including null, are grouped together.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    matches = _find_matches(docs, benchmark, search).withColumn(
        "doc_id", col("row.doc_id")
    )
    best_match = min_by(
        struct(*_MATCH_FIELDS),
        struct(-col("similarity"), -col("alignment"), *_MATCH_FIELDS),
    )
    return (
        matches.groupBy("doc_id", "item_id")
        .agg(best_match.alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: SimHashSearch = SimHashSearch()
) -> DataFrame:
    """Drop rows of `docs` whose text contains a benchmark item. Rows that share an id are checked independently."""
    contaminated = (
        _find_matches(docs, benchmark, search)
        .select(col("row").alias("found"))
        .distinct()
    )
    contaminated = broadcast_if_small(materialize(contaminated))
    return docs.join(contaminated, _row_key() == contaminated["found"], "left_anti")


def _row_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, search: SimHashSearch
) -> DataFrame:
    docs = docs.select(_row_key().alias("row"), "text")
    items = benchmark.select(
        col("item_id").cast("long"), _words("text").alias("words")
    ).distinct()
    items = materialize(
        items.filter(F.size("words") > 0).withColumn(
            "item", monotonically_increasing_id()
        )
    )
    parts = _split_items(items)
    entry_count = (
        F.sum(F.size("words") - col("window") + 1)
        * BLOCKS
        * len(block_flip_masks(search.radius))
    )
    hits = [
        _find_candidate_windows(
            docs,
            parts.filter(col("stride") == stride),
            stride,
            sorted(sizes),
            search.radius,
            n_entries,
        )
        for stride, sizes, n_entries in parts.groupBy("stride")
        .agg(collect_set("window"), entry_count)
        .collect()
    ]
    empty_df = docs.selectExpr(
        "row", "0L AS item", "0 AS start", "0 AS item_size", "0 AS distance"
    ).limit(0)
    candidates = reduce(DataFrame.unionByName, hits, empty_df).groupBy(
        "row", "item", "start", "item_size"
    )
    return _verified(
        _extract_passages(
            docs, materialize(candidates.agg(F.min("distance").alias("distance")))
        ),
        items,
        search,
    )


def _words(text_col: str) -> Column:
    # Uppercase rather than lowercase, so that "ß" matches "SS".
    word_chars = r"\p{L}\p{N}\p{M}"
    return regexp_extract_all(
        upper(text_col),
        lit(f"[{word_chars}&&[^{UNSPACED_SCRIPTS}]]+|[{word_chars}]"),
        0,
    )


def _explode_window_starts(texts: DataFrame, starts: Column) -> DataFrame:
    """Hash `words` into `hashes` and explode to one row per window `start`."""
    hashed = texts.withColumn("hashes", transform("words", lambda word: xxhash64(word)))
    return hashed.withColumn("start", explode(starts))


def _split_items(items: DataFrame) -> DataFrame:
    """Split items into parts (`part_start`, `words`), with a `window` and `stride` guaranteed to find exact copies."""
    n_parts = ceil(F.size("words") / MAX_PART_WORDS)
    part_length = ceil(F.size("words") / n_parts)
    part_start = least(col("number") * part_length, F.size("words") - part_length).cast(
        "int"
    )
    parts = items.withColumn("number", explode(sequence(lit(0), n_parts - 1))).select(
        "item",
        F.size("words").alias("item_size"),
        part_start.alias("part_start"),
        F.slice("words", part_start + 1, part_length).alias("words"),
    )
    stride = when(F.size("words") >= 3 * _STRIDE - 1, _STRIDE).otherwise(1)
    window = (floor((F.size("words") + 1) / stride) - 1) * stride
    window = when(window > _SHORT_WINDOW, window - stride).otherwise(window)
    return parts.withColumns({"stride": stride, "window": window.cast("int")})


def _build_simhash_index(parts: DataFrame, sizes: list[int], radius: int) -> DataFrame:
    starts = _explode_window_starts(
        parts, sequence(lit(0), F.size("hashes") - col("window"))
    )
    windows = window_fingerprints(starts, sizes).filter("size = window")
    variants = hamming_blocks(windows).withColumn(
        "flip", explode(lit(block_flip_masks(radius)))
    )
    return variants.select(
        col("block").bitwiseXOR(col("flip")).alias("block"),
        "item",
        (col("part_start") + col("start")).alias("offset"),
        "item_size",
        col("fingerprint").alias("item_fingerprint"),
    )


def _find_candidate_windows(
    docs: DataFrame,
    parts: DataFrame,
    stride: int,
    sizes: list[int],
    radius: int,
    n_entries: int,
) -> DataFrame:
    """Find document windows within `radius` bits of an indexed window and return the item's implied `start` offset."""
    n_words = F.size("hashes")
    start = col("start")
    size = col("size")
    strided_starts = sequence(
        lit(0), greatest(n_words - min(sizes), lit(0)), lit(stride)
    )
    tail_starts = array(
        *(greatest(n_words - window_size, lit(0)) for window_size in sizes)
    )
    starts = _explode_window_starts(
        docs.select("row", _words("text").alias("words")),
        array_union(strided_starts, tail_starts),
    )
    is_aligned = (
        start % when(size <= _SHORT_WINDOW, stride).otherwise(2 * stride) == 0
    ) | (start + size == n_words)
    probes = hamming_blocks(window_fingerprints(starts, sizes).filter(is_aligned))
    index = _build_simhash_index(parts, sizes, radius)
    if n_entries <= limits.MAX_BROADCAST_KEYS:
        joined = probes.join(broadcast(index), "block")
    else:
        salted_index = index.withColumn("salt", explode(lit(list(range(_SALTS)))))
        joined = probes.withColumn(
            "salt", pmod(F.hash("row", "start"), lit(_SALTS))
        ).join(salted_index, ["block", "salt"])
    distance = bit_count(col("fingerprint").bitwiseXOR(col("item_fingerprint"))).alias(
        "distance"
    )
    candidates = joined.filter(distance <= radius)
    return candidates.select(
        "row", "item", (start - col("offset")).alias("start"), "item_size", distance
    )


def _extract_passages(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract an item-length `passage` and a padded `wider` one per candidate, tokenizing each document only once."""
    by_row = candidates.groupBy("row").agg(
        collect_list(struct(*candidates.drop("row").columns)).alias("places")
    )
    candidate_docs = docs.join(
        (
            broadcast(by_row)
            if candidates.count() <= limits.MAX_BROADCAST_KEYS
            else by_row
        ),
        "row",
    )
    start = greatest("start", lit(0))
    end = col("start") + col("item_size")
    padded_start = greatest(start - _MARGIN_WORDS, lit(0))
    return (
        candidate_docs.withColumn("words", _words("text"))
        .select("row", "words", inline("places"))
        .select(
            "row",
            "item",
            "distance",
            start.alias("first_word"),
            F.slice("words", start + 1, end - start).alias("passage"),
            F.slice(
                "words", padded_start + 1, end + _MARGIN_WORDS - padded_start
            ).alias("wider"),
        )
    )


def _verified(
    passages: DataFrame, items: DataFrame, search: SimHashSearch
) -> DataFrame:
    n_bytes = items.agg(
        F.sum(octet_length(array_join("words", "")) + 16 * F.size("words"))
    ).first()[0]
    shingled = items.withColumn(
        "shingle_words", least(F.size("words"), lit(search.shingle_words))
    )
    shingled = shingled.withColumn("shingles", _shingles(col("words"))).drop("words")
    if (n_bytes or 0) <= _MAX_BROADCAST_BYTES:
        joined = passages.join(broadcast(shingled), "item")
    else:
        with_salt_key = materialize(
            passages.withColumn("place", xxhash64("row", "first_word"))
        )
        joined = salted_join(with_salt_key, shingled, "item", "place")
    similarity, alignment = (
        _containment_score(col("shingles"), _shingles(col(name)))
        for name in ("wider", "passage")
    )
    # Wrapping this expensive expression in explode() stops the optimizer from pushing it into the join condition.
    scored = joined.withColumn("n_words", F.size("passage")).withColumn(
        "similarity", explode(array(similarity))
    )
    matches = scored.filter(col("similarity") >= search.threshold)
    return matches.select(
        "row", "item_id", alignment.alias("alignment"), *_MATCH_FIELDS
    )


def _shingles(words: Column) -> Column:
    """Build word shingles, each suffixed with its occurrence index so that set operations preserve duplicates.

    Shingles are strings because Spark intersects strings by hashing but compares structs pairwise.
    """
    size = col("shingle_words")
    starts = F.filter(
        sequence(lit(1), F.size(words)), lambda start: start + size - 1 <= F.size(words)
    )
    sorted_shingles = sort_array(
        transform(starts, lambda start: array_join(F.slice(words, start, size), " "))
    )

    def index_occurrences(shingles: Column) -> Column:
        def add_suffix(shingle: Column, index: Column) -> Column:
            occurrence = when(
                get(shingles, index - 1) == shingle,
                index + 1 - array_position(shingles, shingle),
            )
            return concat_ws(_NUMBER_PLACEHOLDER, shingle, occurrence.otherwise(0))

        return transform(shingles, add_suffix)

    # Bind the array to a lambda argument so it is evaluated once rather than once per shingle.
    return transform(array(sorted_shingles), index_occurrences)[0]


def _containment_score(item: Column, passage: Column) -> Column:
    def sum_weights(shingles: Column) -> Column:
        return aggregate(
            shingles,
            lit(0.0),
            lambda acc, shingle: acc + instr(shingle, _NUMBER_PLACEHOLDER) - 1,
        )

    return sum_weights(array_intersect(item, passage)) / sum_weights(item)
