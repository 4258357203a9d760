"""Helpers for building small test corpora. All texts, names, addresses and numbers are synthetic."""

import re
import string
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.tables import SCHEMAS
from tickloom.sources.tables import table_path

_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka ro mi tel un é ba so ñu ver li po da ß gre on".split()


def generate_text(seed: int | str, n_words: int) -> str:
    rng = Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice([""] * 8 + [",", "."]) for word in words)


LONG_TEXT = generate_text("long", 320_000)
_SPECIAL_CHARACTERS = "A\u00a0b \x00 É\u2003é \U0001f701\n\nx\r\n x\nx"
EDGE_CASE_ROWS = list(
    enumerate(
        [
            None,
            "",
            " \t\n\v\f\r ",
            "one",
            _SPECIAL_CHARACTERS,
            generate_text(1, 80),
            LONG_TEXT,
        ]
    )
)
# Also cover a duplicate row, a duplicate ID, a duplicate text, null IDs and a negative ID.
EDGE_CASE_ROWS += [
    (5, generate_text(1, 80)),
    (3, generate_text(2, 60)),
    (-7, generate_text(1, 80)),
    (None, generate_text(3, 70)),
    (None, None),
]


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the schema of `table_name`, filling missing trailing columns with nulls."""
    schema = pa.schema(
        [
            (column, _TYPES[dtype])
            for column, dtype in map(str.split, SCHEMAS[table_name].split(","))
        ]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_corpus(corpus_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write a corpus, splitting each table round-robin across two Parquet files. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        rows = list(tables.get(table_name, []))
        path = Path(table_path(str(corpus_dir), table_name))
        path.mkdir(parents=True)
        for part in range(2):
            pq.write_table(
                make_arrow_table(table_name, rows[part::2]), path / f"{part}.parquet"
            )
    return str(corpus_dir)


def read_rows(corpus_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(table_path(corpus_dir, table_name))
            .select(columns)
            .to_pydict()
            .values()
        )
    )


def read_documents(corpus_dir: str) -> list[tuple[int | None, str]]:
    """Return (doc_id, text) for each document, replacing null text with an empty string."""
    return [
        (doc_id, text or "")
        for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text")
    ]


def with_passthrough_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns, plus some that collide with operators' internal columns, each set to its own name."""
    column_names = (
        *column_names,
        "row",
        "count",
        "key",
        "group",
        "start",
        "node",
        "label",
        "a.b",
    )
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in column_names))


def passthrough_columns_preserved(df: DataFrame) -> bool:
    return all(
        row[name] == name
        for row in df.collect()
        for name in ("row", "count", "key", "node", "label", "a.b")
    )


def ascii_lower(text: str) -> str:
    return text.translate(_LOWER)


def split_on_whitespace(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def split_normalized_words(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
