"""Sample data for the text operator tests. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu ña ré ßö".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "one",
    "It's they'RE we'll 'd 12345 3.14 x²",
    "trailing   \n\n  spaces  ",
    "no break em\u0085next line\x1cfile\x00nul\x0bvt\x7f",
    "ΟΔΟΣ İstanbul ǅ é é ﬁ Å �",
    "日本語のテキスト 한국어 Привет مرحبا 👩‍👩‍👧 🙂",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> <|endoftext|",
    "a" * 3_000,
    "ab " * 700,
    "=-" * 400 + " " * 300 + "!",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate a pseudorandom word sequence that is unlikely to collide across seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edited(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` random words in ``text`` with unique placeholders."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def create_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a very long text, duplicates, an ID with two texts, and null IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (200, generate_text(200, 60_000)),
        *[(201, generate_text(201, 90))] * 2,
        (202, generate_text(202, 90)),
        (202, generate_text(203, 90)),
        (None, generate_text(204, 90)),
        (None, generate_text(202, 90)),
        (None, None),
    ]


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns, plus columns whose names collide with the operators' internal ones."""
    default_names = (
        "row_key",
        "record",
        "RECORD_",
        "finding",
        "original",
        "count",
        "dotted.name",
    )
    return df.withColumns(dict.fromkeys((*default_names, *names), lit("extra")))


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter for order-independent comparison, converting lists to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, df.select(*columns or "*").collect()))


def read_parquet_rows(data_dir: Path, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(data_dir / f"{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
