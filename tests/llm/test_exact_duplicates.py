"""Test exact deduplication against a dictionary-based reference implementation. All texts are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import length, lit

from newsdrift.llm.exact_duplicates import (
    find_duplicate_groups,
    drop_exact_duplicates,
    md5_bytes,
)
from tests.llm.corpus import (
    DOCUMENTS,
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, make_dataframe, get_query_plan, collect_rows

# A published MD5 collision: two different strings with the same digest.
MD5_COLLISION_TEXTS = [
    "TEXTCOLLBYfGiJUETHQ4hAcKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak",
    "TEXTCOLLBYfGiJUETHQ4hEcKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak",
]


def weak_hash(content):
    return length(content) % 5


def brute_force_deduplicate(rows: list[dict], pick=min) -> list[dict]:
    groups = defaultdict(list)
    for row in rows:
        groups[row["text"] or ""].append(row["doc_id"])
    return [
        {
            "doc_id": doc_id,
            "keep_id": keep_id,
            "group_size": len(ids),
            "kept": doc_id is not None and doc_id == keep_id,
        }
        for ids in groups.values()
        for keep_id in [
            pick((doc_id for doc_id in ids if doc_id is not None), default=None)
        ]
        for doc_id in ids
    ]


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    rng = random.Random(3)
    texts = [
        None,
        "",
        " ",
        "a",
        "A",
        "a ",
        "é",
        "é",
        *(generate_text(rng, 6) for _ in range(150)),
    ]
    return [
        {"doc_id": n - 50, "text": "the same" if n % 3 == 0 else rng.choice(texts)}
        for n in range(600)
    ]


@pytest.mark.parametrize("content_hash", [md5_bytes, weak_hash])
@pytest.mark.parametrize(("keep", "pick"), [("smallest", min), ("largest", max)])
def test_groups_byte_identical_texts_regardless_of_hash(
    spark, rows, content_hash, keep, pick
):
    docs = make_dataframe(spark, DOCUMENTS, rows).repartition(5)
    expected = brute_force_deduplicate(rows, pick)
    assert_same_rows(
        collect_rows(find_duplicate_groups(docs, keep, content_hash=content_hash)),
        expected,
    )
    kept_ids = [
        row["doc_id"]
        for row in collect_rows(drop_exact_duplicates(docs, keep, content_hash))
    ]
    assert sorted(kept_ids) == sorted(row["doc_id"] for row in expected if row["kept"])


def test_md5_collision_produces_separate_groups(spark):
    assert (
        len({hashlib.md5(text.encode()).digest() for text in MD5_COLLISION_TEXTS}) == 1
    )
    actual = collect_rows(
        find_duplicate_groups(
            make_documents(spark, [*MD5_COLLISION_TEXTS, MD5_COLLISION_TEXTS[1]])
        ).orderBy("doc_id")
    )
    assert [(row["keep_id"], row["group_size"]) for row in actual] == [
        (0, 1),
        (1, 2),
        (1, 2),
    ]


def test_duplicate_groups_include_all_edge_case_rows(spark):
    groups = find_duplicate_groups(make_edge_case_documents(spark), carry=["hash"])
    assert {row["hash"] for row in collect_rows(groups)} == {"extra"}
    assert_same_rows(
        collect_rows(groups.drop("hash")),
        brute_force_deduplicate(make_edge_case_rows()),
    )


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    docs = make_edge_case_documents(spark).withColumns(
        {"content": lit(1), "marked": lit(2)}
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row["doc_id"] or 0 for row in collect_rows(deduplicated)) == [
        0,
        0,
        2,
        3,
        5,
        6,
        7,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_duplicate_groups(make_documents(spark, [])).count()
        == drop_exact_duplicates(make_documents(spark, [])).count()
        == 0
    )


def test_query_plans_contain_no_python_udfs(spark, rows):
    docs = make_dataframe(spark, DOCUMENTS, rows)
    plans = get_query_plan(
        find_duplicate_groups(docs, content_hash=weak_hash)
    ) + get_query_plan(drop_exact_duplicates(docs))
    assert not any(keyword in plans for keyword in ("Python", "Arrow", "Pandas"))


def test_rejects_unknown_keep_strategy(spark):
    with pytest.raises(ValueError, match="smallest"):
        find_duplicate_groups(make_documents(spark, ["a"]), keep="first")
