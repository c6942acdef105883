"""Input tables and vocabulary files for the built-in text queries."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from nestegg.dataset import Dataset
from nestegg.session import repartition_if_needed
from nestegg.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    ("doc_id",),
)
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"}, ("item_id",))
PAGES = Table(
    "pages", {"page_id": "bigint", "url": "string", "html": "string"}, ("page_id",)
)
CONVERSATIONS = Table(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
    ("conv_id", "turn"),
)

MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return Dataset(spark, data_dir).read(table)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, DOCUMENTS))


def repartition_small_input(docs: DataFrame) -> DataFrame:
    """Repartition ``docs`` if it is read from a few small files that would leave most cores idle."""
    return (
        repartition_if_needed(docs)
        if 2 * len(docs.inputFiles())
        < docs.sparkSession.sparkContext.defaultParallelism
        else docs
    )


def resolve_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to ``filename`` in ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
