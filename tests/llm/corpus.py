"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from newsdrift.schemas import LONG, STRING, build_schema
from tests.support import make_dataframe

DOCUMENTS = build_schema(
    doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
)
BENCHMARK = build_schema(item_id=LONG, text=STRING)

SYLLABLES = {
    "en": "th an er on re ing wh ea sh ly".split(),
    "de": "sch ung ein keit ü pf ge ich tz au".split(),
    "el": "λο γος πο λις κα τα μη θε ρι ων".split(),
}

# Column names that the operators use themselves.
CONFLICTING_COLUMNS = """_salt _part arc assessed bucket class_id count digest draw features found grade hash hashes host item_id
keep label length offset part path position probability queue rank row score sequence_id shard size slot spans start
token words""".split()


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply `n_edits` random word substitutions, deletions or insertions to the text."""
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        new_word = f"new{rng.randrange(10**6)}"
        words[index : index + 1] = rng.choice(
            [[new_word], [], [new_word, words[index]]]
        )
    return " ".join(words)


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_dataframe(
        spark,
        DOCUMENTS,
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)],
    )


def make_edge_case_rows() -> list[dict]:
    """Build rows with null, empty, blank, duplicate, very long and Unicode text, plus a duplicate row and a null id."""
    rng = random.Random(1)
    plain_text = generate_text(rng, 40)
    texts = [
        None,
        "",
        " \n\t",
        plain_text,
        plain_text,
        generate_text(rng, 100_000),
        "x" * 20_000,
        "日本語 📈\x00 ß\u00a0İ 42",
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    return [*rows, rows[3], {"doc_id": None, "text": generate_text(rng, 30)}]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(
        make_dataframe(spark, DOCUMENTS, make_edge_case_rows())
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )
