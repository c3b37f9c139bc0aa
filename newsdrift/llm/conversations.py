"""Minimum-cost conversation repair using a rank-convergence parallel Viterbi algorithm.

Follows Maleki, Musuvathi and Mytkowicz (PPoPP 2014). Conversations are split into chunks with a bounded number of
turns, which are processed in parallel:

1. Each chunk runs the recurrence backwards from a speculative cost vector. Only the last chunk's vector is exact.
2. Fix-up passes recompute each chunk from a later chunk's vector, until all results differ from the previous pass
   only by constants. A few alternating turns make a chunk's result independent of its initial vector, so one pass
   usually suffices. A long run of a single role preserves that dependency, so each further pass doubles the
   lookahead to limit the number of passes.
3. The converged costs give each chunk a map from entry state to exit state. These maps are composed, and each chunk
   then traces its part of the minimum-cost edit sequence from its actual entry state.

The passes shuffle one symbol per turn and no text. A conversation that fits in one chunk needs no speculation and
only a single shuffle.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    element_at,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsdrift import limits
from newsdrift.llm import turn_trellis as grammar
from newsdrift.llm.frames import materialize_compacted, salted_join, with_group_totals
from newsdrift.llm.turn_trellis import (
    EditCosts,
    Trellis,
    apply_transfer_matrix,
    normalize_costs,
)
from newsdrift.scratch import materialize

CHUNK_TURNS = 256
REPAIR_METRICS = ("blank", "duplicate", "truncated", "illegal", "cost")

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_VALID_TRANSITIONS = ("su", "ua", "au")

_CHUNK_KEY = ["conv_id", "chunk"]
_VECTORS_SCHEMA = "chunk long, symbols string, before array<double>, after array<double>, bridge array<array<double>>"
_COUNTS_SCHEMA = ", ".join(f"{name} long" for name in ("gaps", *REPAIR_METRICS))
_PIECES_SCHEMA = f"chunk long, {_COUNTS_SCHEMA}, audit string, turns array<struct<role string, text string, edit string>>"
_ROWS_PER_BATCH = 256


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), chunk_turns: int = CHUNK_TURNS
) -> DataFrame:
    """Repair (`conv_id`, `turn`, `role`, `text`) rows into an optional system turn followed by user-assistant pairs.

    Turns are ordered by `turn` (nulls first), then by role and text. Roles are identified by their first letter.
    Blank turns and duplicates of an earlier role and text are deleted; a text without sentence-ending punctuation
    is flagged as truncated. Ties between minimum-cost repairs go to the lexicographically smallest `audit`, a string
    of edit codes: D (delete), I (insert an empty text), K (keep) and R (reassign the role).

    Returns one row per `conv_id` and `chunk`, with the repaired `turns` (role, text, edit), the chunk's part of the
    `audit`, the count of missing turn numbers as `gaps`, the `REPAIR_METRICS`, and `is_whole` if the conversation
    did not need chunking. `chunk_turns` affects only the chunk boundaries.

    A null role or text is treated as a single space, and there is no limit on text length. Repeated rows count as
    duplicates. Rows with a null `conv_id` are dropped, other columns are ignored, and empty input returns no rows.
    """
    if min(costs) <= 0 or chunk_turns < 1:
        raise ValueError("Edit costs and chunk_turns must be above 0")
    trellis = Trellis(costs)
    filled_cols = (coalesce(name, lit(" ")).alias(name) for name in ("role", "text"))
    turns = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id", col("turn").cast("long"), *filled_cols
    )

    sizes = turns.groupBy("conv_id").agg(F.count("*").alias("size"))
    long_conversations = materialize_compacted(sizes.filter(col("size") > chunk_turns))
    n_long = long_conversations.count()
    if n_long <= limits.MAX_BROADCAST_KEYS:
        with_size = turns.join(broadcast(long_conversations), "conv_id", "left")
    else:
        with_size = salted_join(turns, long_conversations, "conv_id", "turn", "left")

    def repair_chunks(chunks: DataFrame, is_whole: bool) -> DataFrame:
        return _map_rows(
            chunks, partial(_repair_chunk, trellis), _PIECES_SCHEMA
        ).withColumn("is_whole", lit(is_whole))

    pieces = repair_chunks(
        _build_single_chunks(with_size.filter("size IS NULL"), trellis), True
    )
    if n_long:
        chunks = _split_into_chunks(
            with_size.filter("size IS NOT NULL").drop("size"), chunk_turns
        )
        pieces = pieces.union(repair_chunks(_with_boundaries(chunks, trellis), False))
    return pieces


def repaired_turns(pieces: DataFrame) -> DataFrame:
    """Explode `repair_conversations` output into one row per turn (role, text, edit), indexed by `chunk` and `place`."""
    exploded = pieces.select(*_CHUNK_KEY, posexplode("turns").alias("place", "turn"))
    return exploded.select(*_CHUNK_KEY, "place", "turn.*")


def repair_reports(pieces: DataFrame) -> DataFrame:
    """Aggregate `repair_conversations` output into one row per conversation.

    Each row has `gaps`, the `REPAIR_METRICS`, `audit` and `repaired_sha256`, the digest of the `role:text` lines.
    Partial SHA-256 digests cannot be merged, so the chunks of a long conversation are streamed in order through a
    single task, which holds only the audit and one batch of chunks in memory.
    """
    lines = F.transform(
        "turns", lambda turn: concat_ws(":", turn["role"], turn["text"])
    )
    serialized = pieces.select(
        *_CHUNK_KEY,
        "gaps",
        *REPAIR_METRICS,
        "audit",
        array_join(lines, "\n").alias("lines"),
        "is_whole",
    )
    single_chunk = serialized.filter("is_whole").withColumn(
        "repaired_sha256", sha2("lines", 256)
    )
    sorted_chunks = (
        serialized.filter(~col("is_whole"))
        .repartition("conv_id")
        .sortWithinPartitions(*_CHUNK_KEY)
    )
    merged = _transform_rows(
        sorted_chunks,
        _merge_pieces,
        f"{_COUNTS_SCHEMA}, audit string, repaired_sha256 string",
    )
    return single_chunk.select(*merged.columns).union(merged)


def _build_single_chunks(turns: DataFrame, trellis: Trellis) -> DataFrame:
    chunks = (
        turns.withColumns({"copies": lit(1), "said_before": lit(False)})
        .groupBy("conv_id")
        .agg(_collect_sorted_turns())
    )
    constants = {
        "chunk": 0,
        "is_last": True,
        "state": grammar.START,
        "after": trellis.at_end,
    }
    return chunks.withColumns({name: lit(value) for name, value in constants.items()})


def _split_into_chunks(turns: DataFrame, chunk_turns: int) -> DataFrame:
    """Collapse duplicate rows into one with a count, number them with a global sort, and group them into chunks."""
    distinct = turns.groupBy(*turns.columns).agg(F.count("*").alias("copies"))
    keyed = distinct.withColumn("saying", struct("conv_id", "role", sha2("text", 256)))
    flagged = with_group_totals(
        keyed, "saying", "turn", F.min(struct("turn")).alias("first")
    )
    flagged = flagged.select(
        *distinct.columns, (struct("turn") > col("first")).alias("said_before")
    )

    position_cols = {
        "part": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    ordered = materialize(flagged.orderBy(*turns.columns).withColumns(position_cols))
    partition_stats = ordered.groupBy("conv_id", "part").agg(
        F.count("*").alias("size"), F.min("serial").alias("first")
    )
    conv_window = Window.partitionBy("conv_id")
    offset = (
        F.sum("size").over(conv_window.orderBy("part")) - col("size") - col("first")
    )
    offsets = partition_stats.select(
        "conv_id",
        "part",
        offset.alias("shift"),
        F.sum("size").over(conv_window).alias("total"),
    )

    numbered = ordered.join(offsets, ["conv_id", "part"]).withColumn(
        "position", col("serial") + col("shift")
    )
    is_last = F.max(col("position") + 1 == col("total")).alias("is_last")
    chunk = expr(f"position div {chunk_turns}").alias("chunk")
    return materialize_compacted(
        numbered.groupBy("conv_id", chunk).agg(_collect_sorted_turns(), is_last),
        rows_per_task=1024,
    )


def _collect_sorted_turns() -> Column:
    return sort_array(
        collect_list(struct("turn", "role", "text", "copies", "said_before"))
    ).alias("turns")


def _with_boundaries(chunks: DataFrame, trellis: Trellis) -> DataFrame:
    """Add each chunk's boundary conditions: the `after` cost vector, the initial `state` and the `previous` turn."""
    vectors = _propagate_costs(chunks, trellis)
    last_turn = element_at("turns", -1).dropFields("text").alias("previous")
    previous_turns = chunks.select(
        "conv_id", (col("chunk") + 1).alias("chunk"), last_turn
    )
    boundaries = vectors.select(*_CHUNK_KEY, "after").join(
        _resolve_initial_states(vectors, trellis), _CHUNK_KEY
    )
    return chunks.join(boundaries.join(previous_turns, _CHUNK_KEY, "left"), _CHUNK_KEY)


def _propagate_costs(chunks: DataFrame, trellis: Trellis) -> DataFrame:
    """Compute the exact cost vectors before and after each chunk.

    Invariant: the last `distance` chunks of a conversation are exact. If a pass changes nothing, each remaining
    chunk is consistent with the one `distance` chunks ahead, so it is exact too.
    """
    vectors = materialize_compacted(
        _map_rows(chunks, partial(_compute_speculative_costs, trellis), _VECTORS_SCHEMA)
    )
    distance = 1
    while True:
        ahead = _shifted(
            vectors, -distance, struct("symbols", "before", "bridge").alias("ahead")
        )
        joined = vectors.join(ahead, _CHUNK_KEY, "left")
        vectors = materialize_compacted(
            _map_rows(
                joined,
                partial(_recompute_chunk_costs, trellis),
                f"{_VECTORS_SCHEMA}, changed boolean",
            )
        )
        if vectors.filter("changed").isEmpty():
            return vectors
        distance *= 2


def _resolve_initial_states(vectors: DataFrame, trellis: Trellis) -> DataFrame:
    """Compose the state maps, doubling the lookback each pass, until every chunk has a unique initial state."""
    state_maps = _map_rows(
        vectors, partial(_compute_state_map, trellis), "chunk long, states array<int>"
    )
    first_chunks = vectors.filter("chunk = 0").select(
        *_CHUNK_KEY, lit([grammar.START] * len(grammar.STATES))
    )
    entry_states = materialize_compacted(
        _shifted(state_maps, 1, col("states")).union(first_chunks)
    )
    distance = 1
    while not entry_states.filter(array_min("states") < array_max("states")).isEmpty():
        joined = entry_states.join(
            _shifted(entry_states, distance, col("states").alias("earlier")),
            _CHUNK_KEY,
            "left",
        )
        composed = F.transform("earlier", lambda state: get("states", state))
        entry_states = materialize_compacted(
            joined.select(*_CHUNK_KEY, coalesce(composed, "states").alias("states"))
        )
        distance *= 2
    return entry_states.select(*_CHUNK_KEY, get("states", 0).alias("state"))


def _shifted(chunks: DataFrame, distance: int, value: Column) -> DataFrame:
    return chunks.select("conv_id", (col("chunk") + distance).alias("chunk"), value)


def _map_rows(
    rows: DataFrame, function: Callable[[dict], dict], columns: str
) -> DataFrame:
    return _transform_rows(
        rows, lambda partition: (row | function(row) for row in partition), columns
    )


def _transform_rows(
    rows: DataFrame, function: Callable[[Iterator[dict]], Iterable[dict]], columns: str
) -> DataFrame:
    """Apply `function` to each partition's rows. The output schema is `conv_id` plus the DDL string `columns`."""
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(columns)])
    arrow_schema = to_arrow_schema(schema)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(offset, _ROWS_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
        )
        for results in batched(
            function(row for batch_slice in slices for row in batch_slice.to_pylist()),
            _ROWS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(list(results), arrow_schema)

    return rows.mapInArrow(transform, schema)


def _compute_speculative_costs(trellis: Trellis, chunk: dict) -> dict:
    symbols = _encode_symbols(chunk["turns"], _detect_faults(chunk["turns"]))
    after = trellis.at_end if chunk["is_last"] else [0.0] * len(grammar.STATES)
    before = normalize_costs(trellis.costs_before(symbols, after))
    return {
        "symbols": symbols,
        "before": before,
        "after": after,
        "bridge": grammar.IDENTITY_TRANSFER_MATRIX,
    }


def _recompute_chunk_costs(trellis: Trellis, chunk: dict) -> dict:
    """Recompute costs from the chunk `ahead` and extend `bridge`, the transfer matrix of the chunks in between."""
    ahead, transfer = chunk["ahead"], chunk["bridge"]
    if ahead is None:
        return {"changed": False}
    after = normalize_costs(apply_transfer_matrix(transfer, ahead["before"]))
    before = normalize_costs(trellis.costs_before(chunk["symbols"], after))
    extended = [
        apply_transfer_matrix(transfer, trellis.costs_before(ahead["symbols"], vector))
        for vector in ahead["bridge"]
    ]
    return {
        "before": before,
        "after": after,
        "bridge": extended,
        "changed": before != tuple(chunk["before"]),
    }


def _compute_state_map(trellis: Trellis, chunk: dict) -> dict:
    return {
        "states": [
            trellis.trace(chunk["symbols"], state, chunk["after"])[-1].state
            for state in grammar.STATES
        ]
    }


def _repair_chunk(trellis: Trellis, chunk: dict) -> dict:
    turns = chunk["turns"]
    state = chunk["state"]
    faults = _detect_faults(chunk["turns"])
    moves = trellis.trace(_encode_symbols(turns, faults), state, chunk["after"])
    closing_edits = grammar.CLOSING_EDITS[moves[-1].state] if chunk["is_last"] else ""

    repaired = []
    for turn, edits in [
        *zip(turns, (move.edits for move in moves)),
        (None, closing_edits),
    ]:
        for edit in edits.replace("D", ""):
            role = turn["role"] if edit == "K" else grammar.EXPECTED_ROLE[state]
            repaired.append(
                {
                    "role": role,
                    "text": "" if edit == "I" else turn["text"],
                    "edit": edit,
                }
            )
            state = (
                grammar.AFTER_SYSTEM
                if role[0] == "s"
                else grammar.STATE_AFTER_EXPECTED_ROLE[state]
            )

    n_duplicates = sum(turn["copies"] - 1 for turn in turns)
    cost = (
        sum(move.cost for move in moves)
        + n_duplicates * trellis.costs.delete
        + len(closing_edits) * trellis.costs.insert
    )
    audit = (
        "".join(
            move.edits + "D" * (turn["copies"] - 1) for turn, move in zip(turns, moves)
        )
        + closing_edits
    )
    return _compute_repair_metrics(turns, faults, chunk.get("previous")) | {
        "cost": cost,
        "audit": audit,
        "turns": repaired,
    }


def _detect_faults(turns: list[dict]) -> list[str | None]:
    seen, faults = set(), []
    for turn in turns:
        dedup_key = (turn["role"], turn["text"])
        trimmed = turn["text"].rstrip(_WHITE_SPACE)
        if not trimmed:
            faults.append("blank")
        elif turn["said_before"] or dedup_key in seen:
            faults.append("duplicate")
        else:
            faults.append(None if trimmed.endswith(_SENTENCE_ENDS) else "truncated")
        seen.add(dedup_key)
    return faults


def _encode_symbols(turns: list[dict], faults: list[str | None]) -> str:
    def encode_turn(turn: dict, fault: str | None) -> str:
        role_code = turn["role"][0] if turn["role"].startswith(("s", "u", "a")) else "o"
        return {None: role_code, "truncated": role_code.upper()}.get(
            fault, grammar.MUST_DELETE
        )

    return "".join(map(encode_turn, turns, faults))


def _compute_repair_metrics(
    turns: list[dict], faults: list[str | None], previous_turn: dict | None
) -> dict:
    counts = Counter(faults)
    for turn, fault in zip(turns, faults):
        counts["blank" if fault == "blank" else "duplicate"] += turn["copies"] - 1
        counts["illegal"] += turn["copies"] - 1
    for prev, curr in pairwise([previous_turn, *turns] if previous_turn else turns):
        counts["illegal"] += (
            prev["role"][:1] + curr["role"][:1] not in _VALID_TRANSITIONS
        )
        if prev["turn"] is not None:
            counts["gaps"] += max(curr["turn"] - prev["turn"] - 1, 0)
    return {name: counts[name] for name in ("gaps", *REPAIR_METRICS)}


def _merge_pieces(pieces: Iterator[dict]) -> Iterator[dict]:
    for conv_id, group in groupby(pieces, itemgetter("conv_id")):
        counts, audits, digest, separator = (
            dict.fromkeys(("gaps", *REPAIR_METRICS), 0),
            [],
            hashlib.sha256(),
            b"",
        )
        for piece in group:
            counts = {name: count + piece[name] for name, count in counts.items()}
            audits.append(piece["audit"])
            if piece["lines"]:
                digest.update(separator + piece["lines"].encode())
                separator = b"\n"
        yield {
            "conv_id": conv_id,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        } | counts
