"""Helpers for building small test corpora. All text here is synthetic."""

import hashlib
import random
import re
import struct
import zlib
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
AUXILIARY_SCHEMAS = {
    "labels": pa.schema({"doc_id": "int64", "toxic": "int32"}),
    "embeddings": pa.schema({"vec_id": "int64", "embedding": pa.list_(pa.float32())}),
    "pages": pa.schema({"page_id": "int64", "url": "string"}),
    "benchmark": pa.schema({"item_id": "int64", "text": "string"}),
}

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "_metadata _slice digest fingerprint group ids key label locator marks other part place position row score shard "
    "size slot start toxic twin other_2 tree index leaf block root proof host path rule verdict terms length rank"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "two words",
    "It's what we'll've, isn't it?'s 'tis ''s 'RE I'd",
    "trailing   spaces   ",
    "\n\nline\n\n  indented\r\n\ttab \n",
    "no\u00a0break \u00a0 em\u2003space \x1c\x85 \u2028x",
    "ÀÉÎ İstanbul ΟΔΟΣ Straße e\u0301 \u0301x",
    "日本語のテキスト 한국어 😀👍🏽 \x00 \ufffd \U00031350",
    "3.14, 1,000 ²½ ٣ x1y2 a.b,c... end.'s",
    "a<|endoftext|>b  <|endoftext|> <|ENDOFTEXT|> <|startoftext|>'s <|endoftext",
    "aaaaaaaaaaaaaaaaaaaaa ======= " + "ab" * 300 + "a" * 257,
]


def generate_text(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = "ba ke mi no su ra te li on an".split(),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_documents() -> list[Document]:
    """Return documents covering edge-case texts, a very long text, duplicate texts, rows and ids, and null ids."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        *(generate_text(seed % 12, 90) for seed in range(20)),
    ]
    return [
        *enumerate(texts),
        (20, texts[20]),
        (21, generate_text(99, 50)),
        (None, texts[22]),
        (None, None),
        (-5, "one"),
    ]


def make_documents_df(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    """Build a three-partition documents DataFrame with extra columns whose names conflict with the operators' own."""
    df = spark.createDataFrame(
        _make_arrow_table(DOCUMENT_SCHEMA, documents).select(["doc_id", "text"])
    ).repartition(3)
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def write_corpus(
    folder: Path, documents: Iterable[tuple] = (), **auxiliary_tables: Iterable[tuple]
) -> str:
    """Write the corpus tables, filling missing trailing values in a row with nulls."""
    pq.write_table(
        _make_arrow_table(DOCUMENT_SCHEMA, documents), folder / "documents.parquet"
    )
    for name, schema in AUXILIARY_SCHEMAS.items():
        pq.write_table(
            _make_arrow_table(schema, auxiliary_tables.get(name, ())),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_rows(source: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{source}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_sql(source: str, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", *AUXILIARY_SCHEMAS):
            connection.execute(f"CREATE VIEW {name} AS FROM '{source}/{name}.parquet'")
        return connection.execute(query).fetchall()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def _make_arrow_table(schema: pa.Schema, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
