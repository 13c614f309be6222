"""Synthetic test documents: prose in three invented languages, low-quality text and edge-case rows."""

import random
import re
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arpent.llm.tables import TABLE_SCHEMAS
from arpent.sources.tables import from_records

# Per language: function words, and the syllables used to generate all other words.
LANGUAGES = {
    "ka": ("ka ti o mu".split(), "ka ki ku ma mi mu ta ti to ra ri ro".split()),
    "st": ("ste an ur ob".split(), "str ang urg sch obl end icht berg ung alt".split()),
    "él": ("le à où de".split(), "lé eau oix çon vè ille aim que pré ouf".split()),
}
CONFLICTING_COLUMNS = """
    score kept size key count copy piece shard cluster rank profile reference mass fingerprint SOURCE_SIZE target word
    n_words hashes digest fold toxic whole a b _fields _reference _common _copies _copy _key _place with.dot
""".split()


def generate_prose(seed: int, lang: str = "ka", n_words: int = 150) -> str:
    rng, (function_words, syllables) = random.Random(seed), LANGUAGES[lang]
    words = []
    for i in range(n_words):
        is_function_word = rng.random() < 0.3
        word = (
            rng.choice(function_words)
            if is_function_word
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        words.append(
            word.capitalize() if i % 10 == 0 else f"{word}." if i % 10 == 9 else word
        )
    return " ".join(words)


def degrade_text(text: str, variant: int) -> str:
    """Return a low-quality variant of `text`: all caps, symbol spam, a keyword list or repeated words."""
    words = text.split()
    return [
        "!! ".join(words).upper(),
        "### ".join(words),
        " | ".join(word.strip(".") for word in words if len(word) > 4),
        " ".join(word for word in words[:6] for _ in range(25)),
    ][variant % 4]


def row(doc_id, text, lang="ka", source="web") -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


@cache
def prose_rows(n_rows: int = 120) -> list[dict]:
    languages = list(LANGUAGES)
    sources = ["web", "books", "web", "news", "Zines"]
    return [
        row(
            doc_id,
            generate_prose(doc_id, languages[doc_id % 3], 60 + doc_id),
            languages[doc_id % 3],
            sources[doc_id % 5],
        )
        for doc_id in range(n_rows)
    ]


@cache
def odd_rows() -> list[dict]:
    duplicate_row = row(1007, generate_prose(1007))
    return [
        row(1000, None),
        row(1001, ""),
        row(1002, " \t\n\x0b\x0c\r"),
        row(1003, "12 345 !? €"),
        row(1004, "Ka"),
        row(
            1005,
            "a\u00a0b\u2003c 😀😀 \x00 İÉß <|endoftext|>\n\nx\r\nx\r\n  it's  \u3000 #",
        ),
        row(1006, generate_prose(1006, n_words=40_000)),
        duplicate_row,
        duplicate_row,
        row(1008, generate_prose(1008)),
        row(1008, generate_prose(1009)),
        row(None, generate_prose(1010)),
        row(None, generate_prose(3, n_words=63)),
        row(1011, generate_prose(1011), lang=None, source=None),
        row(-(2**63), generate_prose(1012), source=""),
        row(2**63 - 1, generate_prose(1012)),
        row(None, None, None, None),
    ]


def documents(spark, rows: list[dict], clashing: bool = False) -> DataFrame:
    docs = from_records(
        spark, rows, StructType.fromDDL(TABLE_SCHEMAS["documents"])
    ).repartition(3)
    return (
        docs.selectExpr("*", *(f"'theirs' AS `{name}`" for name in CONFLICTING_COLUMNS))
        if clashing
        else docs
    )


def write_corpus(folder: Path, **tables: list[dict]) -> str:
    """Write all corpus tables to `folder` as Parquet. Omitted tables are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_id(rows: list[dict], key: str = "doc_id") -> dict:
    return {record[key]: record for record in rows}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_preserves_input(
    result: list[dict], input_rows: list[dict], *overwritten_columns: str
) -> None:
    """Assert that input rows are preserved with duplicates, and only the given conflicting columns are overwritten."""
    expected = Counter(tuple(record.values()) for record in input_rows)
    assert (
        Counter(tuple(record[name] for name in input_rows[0]) for record in result)
        == expected
    )
    assert {name for name in CONFLICTING_COLUMNS if result[0][name] != "theirs"} == set(
        overwritten_columns
    )


def assert_no_python_udfs(plans: list[str]) -> None:
    assert plans and not [
        plan for plan in plans if re.search("Python|Pandas|InArrow", plan)
    ]
