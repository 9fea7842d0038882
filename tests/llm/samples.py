"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallsight.llm.corpus import SCHEMAS
from stallsight.sources.tables import table_path
from stallsight.workspace import create_local_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu é ñu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "\xa0wide\u2003blanks\x1c",
    "🙂 İß\x00 K\n\n🙂 İß\x00 K",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    """Generate text from random synthetic words, varied enough to avoid accidental overlap between passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced by unique tokens."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def make_documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[str | None]
) -> DataFrame:
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return create_local_df(spark, rows, "doc_id bigint, text string")


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents 0 to 7 with unusual and very long texts, duplicate and null IDs, and column name collisions."""
    rows = [
        (doc_id, text, None if doc_id % 2 else "a")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (6, generate_text(6, 60_000), "a"),
        (7, "again", "b"),
        (7, "again", "b"),
        (7, "a draft", "b"),
        (None, "lost", "b"),
    ]
    internal_column_names = "score passages starts removed words rank shard row tile block similarity detections host _cell a.b"
    df = create_local_df(spark, rows, "doc_id bigint, text string, source string")
    return df.withColumns({name: lit("mine") for name in internal_column_names.split()})


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), table_path(folder, name))
    return str(folder)


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"create view {name} as select * from '{table_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
