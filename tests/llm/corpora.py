"""Small test corpora. All text is synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": ["th", "er", "ing", "ou", "and", "wh", "ed", "ly", "on"],
    "fr": ["eau", "é", "oi", "que", "ç", "ment", "elle", "è", "ai"],
}
# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key _key _spans _kept _leaf _plan _place _fields _counts a.b".split()
)


def generate_text(rng: Random, n_words: int, lang: str = "en") -> str:
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_syllables))


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering null, empty, blank and long texts, duplicate rows and ids, and null ids."""
    rng = Random(0)
    duplicate_text = "\n".join(generate_text(rng, 20) for _ in range(6))
    long_text = "\n".join(generate_text(rng, 40) for _ in range(1000))
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "\0 ▁ 😀 𒀀 <s>",
        "a" * 700,
        long_text,
        duplicate_text,
    ]
    rows = [
        *enumerate(texts),
        (9, duplicate_text),
        (9, generate_text(rng, 50)),
        (10, duplicate_text),
    ]
    return [*rows, (None, duplicate_text), (None, generate_text(rng, 50)), (None, None)]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a multi-partition DataFrame from rows of id, text, and optional language and source."""
    padded = [(*row, *[None] * (5 - len(row))) for row in rows]
    return make_df(spark, DOCUMENTS_SCHEMA, padded).repartition(3)


def with_conflicting_columns(docs: DataFrame, *extra_cols: str) -> DataFrame:
    return docs.select(
        "*", *[lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_cols)]
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}
