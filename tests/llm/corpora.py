"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Output and intermediate column names used by the operators.
CLASHING_NAMES = (
    "block component_id content count document draw firsts group head high id ids kept key length "
    "lines load low n_lines n_tokens node number offset part piece rank row score sequence_id "
    "shift spans start terms tile vector weight window"
).split()

# Fragments that tokenizers treat specially: whitespace variants, case, marks and special tokens.
EDGE_CASE_FRAGMENTS = [
    *" " * 6,
    *"\n\t\r\x0b\x1c\x00\x85\xa0 　​﻿▁",
    *"aeTHEéİßΣς́中한🙂'.,!1٣",
    *[
        "the",
        "ing",
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<s>",
    ],
]
edge_case_texts = strategies.lists(
    strategies.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25
).map("".join)


def generate_text(seed: int, n_words: int, per_line: int = 12) -> str:
    """Generate text from synthetic words, a few hundred of which occur frequently."""
    rng = random.Random(seed)
    syllables = "an ber ca de el fo gi ha in jo ka lu me no or pa qui ra so tu".split()
    words = [
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3])))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + per_line]) for i in range(0, n_words, per_line)
    )


def edge_case_documents() -> list[Document]:
    """Return nulls, empty and very long texts, duplicate texts and rows, and a reused ID."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t\n \n"),
        (4, "one"),
        (5, generate_text(5, 60)),
        (5, generate_text(5, 60)),
        (6, generate_text(6, 60)),
        (6, generate_text(7, 60)),
        (7, generate_text(5, 60)),
        (8, generate_text(8, 60_000)),
        (9, "ab" * 10_000),
        (-(2**63), "".join(EDGE_CASE_FRAGMENTS)),
        (None, generate_text(5, 60)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return _create_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def embeddings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    vector_type = pa.list_(pa.float64())
    return _create_df(
        spark, rows, vec_id=pa.int64(), embedding=vector_type, label=pa.int32()
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("extra")))


def read_sample_table(source_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(source_dir) / f"{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def _create_df(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: pa.DataType
) -> DataFrame:
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types))
    ).coalesce(3)
