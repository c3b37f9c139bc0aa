"""Test conversation repair against a search over all edit sequences. All turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from heapq import heappop, heappush
from itertools import pairwise, product

import pytest

from newsdrift.llm import conversations
from newsdrift.llm.conversations import (
    repair_conversations,
    repair_reports,
    repaired_turns,
)
from newsdrift.llm.turn_trellis import EditCosts
from newsdrift.schemas import LONG, STRING, build_schema
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, make_dataframe, collect_rows

TURNS = build_schema(conv_id=LONG, turn=LONG, role=STRING, text=STRING)


def brute_force_repair_reports(
    rows: list[dict], costs: EditCosts = EditCosts()
) -> list[dict]:
    turns_by_id = defaultdict(list)
    for row in rows:
        if row["conv_id"] is not None:
            role, text = (
                " " if row[name] is None else row[name] for name in ("role", "text")
            )
            turns_by_id[row["conv_id"]].append(
                (row["turn"] is not None, row["turn"] or 0, role, text)
            )
    return [
        {"conv_id": conv_id} | build_expected_report(sorted(turns), costs)
        for conv_id, turns in turns_by_id.items()
    ]


def build_expected_report(turns: list[tuple], costs: EditCosts = EditCosts()) -> dict:
    turn_numbers = {turn for has_number, turn, _, _ in turns if has_number}
    messages = [turn[2:] for turn in turns]
    defects = []
    for position, (role, text) in enumerate(messages):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        is_duplicate = (role, text) in messages[:position]
        defects.append(
            "blank"
            if not non_whitespace
            else (
                "duplicate"
                if is_duplicate
                else non_whitespace[-1] in ".!?" or "truncated"
            )
        )
    cost, audit, repaired = find_min_cost_edits(messages, defects, costs)
    return {
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{
            defect: defects.count(defect)
            for defect in ("blank", "duplicate", "truncated")
        },
        "illegal": sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(messages)
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256(
            "\n".join(map(":".join, repaired)).encode()
        ).hexdigest(),
    }


def find_min_cost_edits(
    messages: list[tuple], defects: list, costs: EditCosts
) -> tuple:
    """Search edit sequences in (cost, audit) order. Only the first sequence to reach a state can be optimal."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, repaired = heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (position, initials[-1:]) in visited
        ):
            continue
        visited.add((position, initials[-1:]))
        if position == len(messages) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        for role in ("user", "assistant"):
            heappush(
                queue,
                (cost + costs.insert, audit + "I", position, (*repaired, (role, ""))),
            )
        if position < len(messages):
            heappush(queue, (cost + costs.delete, audit + "D", position + 1, repaired))
        if position < len(messages) and defects[position] not in ("blank", "duplicate"):
            cost += costs.truncated * (defects[position] == "truncated")
            heappush(
                queue,
                (cost, audit + "K", position + 1, (*repaired, messages[position])),
            )
            for role in ("user", "assistant"):
                heappush(
                    queue,
                    (
                        cost + costs.rerole,
                        audit + "R",
                        position + 1,
                        (*repaired, (role, messages[position][1])),
                    ),
                )


def make_conversation(conv_id: int | None, *messages: tuple) -> list[dict]:
    return [
        {"conv_id": conv_id, "turn": n, "role": role, "text": text}
        for n, (role, text) in enumerate(messages)
    ]


def generate_turns(seed: int) -> list[dict]:
    rng, rows = random.Random(seed), []
    for conv_id in range(60):
        roles = rng.choice(
            [
                ["user", "assistant", "system", "tool", "", None],
                ["user"],
                ["user", "assistant"],
            ]
        )
        for turn in range(rng.choice([1, 2, 5, 12, 40])):
            text = rng.choice(
                [
                    None,
                    "",
                    " \n",
                    "Again.",
                    "cut",
                    *(f"Say {turn}{suffix}" for suffix in ("", ".", "? ", "!")),
                ]
            )
            turn_number = rng.choice([None, -3, turn // 2, *[3 * turn] * 9])
            row = {
                "conv_id": conv_id,
                "turn": turn_number,
                "role": rng.choice(roles),
                "text": text,
            }
            rows += [row] * rng.choice([1, 1, 1, 1, 3])
    rng.shuffle(rows)
    return rows


def collect_repair_reports(spark, rows: list[dict], **options) -> list[dict]:
    return collect_rows(
        repair_reports(
            repair_conversations(
                with_conflicting_columns(make_dataframe(spark, TURNS, rows)), **options
            )
        )
    )


@pytest.fixture
def distances(monkeypatch) -> list[int]:
    """Record the lookahead distance of each fix-up pass."""
    recorded = []
    original_shifted = conversations._shifted

    def record_pass(chunks, distance, value):
        recorded.extend([-distance] if distance < 0 else [])
        return original_shifted(chunks, distance, value)

    monkeypatch.setattr(conversations, "_shifted", record_pass)
    return recorded


def test_all_short_conversations_get_min_cost_repair_with_ties_broken_by_audit(spark):
    turn_templates = [
        *product(["system", "user", "assistant", "tool"], ["{}.", "{}"]),
        ("user", " "),
    ]
    turn_sequences = [
        sequence
        for size in range(1, 5)
        for sequence in product(turn_templates, repeat=size)
    ]
    rows = [
        row
        for conv_id, turns in enumerate(turn_sequences)
        for row in make_conversation(
            conv_id, *((role, text.format(n)) for n, (role, text) in enumerate(turns))
        )
    ]
    assert_same_rows(
        collect_repair_reports(spark, rows), brute_force_repair_reports(rows)
    )


@pytest.mark.parametrize(
    ("chunk_turns", "costs"),
    [(1, EditCosts()), (4, EditCosts(5, 2, 1, 7)), (256, EditCosts())],
)
def test_results_are_independent_of_chunk_size(spark, chunk_turns, costs):
    rows = generate_turns(chunk_turns)
    assert_same_rows(
        collect_repair_reports(spark, rows, chunk_turns=chunk_turns, costs=costs),
        brute_force_repair_reports(rows, costs),
    )


def test_long_conversation_lookup_falls_back_to_join_above_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr("newsdrift.limits.MAX_BROADCAST_KEYS", 0)
    rows = generate_turns(7)
    assert_same_rows(
        collect_repair_reports(spark, rows, chunk_turns=16),
        brute_force_repair_reports(rows),
    )


def test_alternating_turns_converge_in_one_pass(spark, distances):
    rows = make_conversation(
        1,
        *((("user", "assistant")[(n + n // 50) % 2], f"Turn {n}.") for n in range(300)),
    )
    assert_same_rows(
        collect_repair_reports(spark, rows, chunk_turns=8),
        brute_force_repair_reports(rows),
    )
    assert distances == [1]


def test_non_converging_turns_take_logarithmic_number_of_passes(spark, distances):
    rows = make_conversation(
        1, ("system", "Be brief."), *[("user", " ")] * 60, ("assistant", "Done.")
    )
    assert_same_rows(
        collect_repair_reports(spark, rows, chunk_turns=2),
        brute_force_repair_reports(rows),
    )
    assert distances == [1, 2, 4, 8, 16, 32]


def test_repaired_turns_include_edit_codes(spark):
    rows = make_conversation(
        1, ("assistant", "Hi."), ("assistant", "Hello."), ("user", ""), ("user", "Why?")
    )
    turns = repaired_turns(
        repair_conversations(make_dataframe(spark, TURNS, rows))
    ).orderBy("chunk", "place")
    assert [tuple(row) for row in turns.select("role", "text", "edit").collect()] == [
        ("user", "Hi.", "R"),
        ("assistant", "Hello.", "K"),
        ("user", "Why?", "K"),
        ("assistant", "", "I"),
    ]


def test_handles_long_texts_duplicate_rows_and_null_ids(spark):
    rows = make_conversation(
        1, ("user", "word " * 200_000 + "."), ("assistant", "日本語 📈\x00!")
    ) + make_conversation(None, ("user", "Lost."))
    rows += make_conversation(2, ("user", "Echo.")) * 1000
    reports = collect_repair_reports(spark, rows)
    assert_same_rows(reports, brute_force_repair_reports(rows))
    assert {row["conv_id"]: row["audit"] for row in reports} == {
        1: "KK",
        2: "K" + "D" * 999 + "I",
    }


def test_empty_input_returns_no_rows(spark):
    assert collect_repair_reports(spark, []) == []


def test_rejects_zero_edit_cost(spark):
    with pytest.raises(ValueError, match="above 0"):
        collect_repair_reports(spark, [], costs=EditCosts(insert=0))
