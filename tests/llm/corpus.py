"""Test corpus helpers: text in synthetic languages and edge cases every operator must handle."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from tests.build import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "aa": "th er on an re he in ed nd ha".split(),
    "bb": "ción ñ as que rr ll do ez ó ga".split(),
    "cc": "sch ung ei ver ß ü keit pf zu ach".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "\n",
    "one",
    "ÀB É \U0001f600 \0 İx",
    "x" * 70_000,
]
# Names that the operators use for their temporary columns.
CONFLICTING_COLUMNS = (
    "row doc key size count value place index _hash _slice _word _bits found".split()
)

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lowercase(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, num_words: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(generate_words(rng, num_words, lang))


def make_documents(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a DataFrame of up to 3 partitions from ``(doc_id, text[, lang[, source]])`` tuples."""
    return make_df(spark, DOCUMENTS_SCHEMA, *rows).coalesce(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    first_row = df.first().asDict()
    assert all(first_row[name] == name for name in [*CONFLICTING_COLUMNS, "a.b"])
