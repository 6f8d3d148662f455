"""Small test corpora. All words, low-quality text and insults are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.building import make_arrow_table, frame

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"
SYLLABLES = {
    "aa": "ka to mi ra su ne",
    "bb": "sch ung ber ei lich öst",
    "cc": "eau qué oui lle vè ion",
}
INSULTS = ["grobnik", "snarfle", "zlüt"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "É İ ß Σς \U0001f3b5 a b c \x00 \x1c\x85",
    "line\nline\n\n\nline\r\n \n \nline",
    "a a a a a a",
    "a b c d e x a b c d e",
    "#*$%&|<> 123 ...",
    "x" * 5000,
]
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "row row_key kept key score digest group length ids offset stratum _slice a.b".split()


def split_words(text: str | None, lower_case: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower_case else text
    )


def random_prose(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    syllables = SYLLABLES[lang].split()
    lengths = rng.choices([1, 2, 3], [5, 3, 1], k=num_words)
    return " ".join("".join(rng.choices(syllables, k=length)) for length in lengths)


def add_insults(rng: random.Random, text: str) -> str:
    words = text.split()
    for insult in rng.choices(INSULTS, k=2):
        words.insert(
            rng.randrange(len(words)), rng.choice([insult, f"{insult.title()},"])
        )
    return " ".join(words)


def random_junk(rng: random.Random, lang: str = "aa") -> str:
    words = random_prose(rng, 40, lang).split()
    variants = [
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word}###" for word in words),
        " | ".join(words),
        " ".join(words[:1] * 40),
    ]
    return rng.choice(variants)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return frame(spark, DOCUMENTS_SCHEMA, rows)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents(spark, enumerate(texts))


def collect_sorted(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def write_tables(
    folder: Path, documents: Iterable[tuple], labels: Iterable[tuple]
) -> str:
    table = make_arrow_table(DOCUMENTS_SCHEMA, documents)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, table["doc_id"])
    pq.write_table(table, folder / "documents.parquet")
    pq.write_table(make_arrow_table(LABELS_SCHEMA, labels), folder / "labels.parquet")
    return str(folder)
