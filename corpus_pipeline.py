"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages
except the last preserve their input columns, regardless of name. The first stage drops null and empty
texts, and the second drops rows with a duplicate ID and text; nulls in other columns pass through. Empty
input produces empty output.
"""

from __future__ import annotations

import json
import logging
import uuid
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from nestegg.jvm import Files
from nestegg.llm.byte_bpe import encode_and_decode
from nestegg.llm.columns import text_bytes
from nestegg.llm.decontamination import drop_contaminated
from nestegg.llm.inputs import (
    BENCHMARK,
    DOCUMENTS,
    MULTILINGUAL_RANKS_FILE,
    repartition_small_input,
    read_table,
    resolve_vocabulary_path,
)
from nestegg.llm.near_duplicates import drop_near_duplicates
from nestegg.llm.quality_rules import drop_low_quality
from nestegg.llm.repeats import remove_repeated_spans
from nestegg.llm.sketches import SimilarityConfig
from nestegg.session import materialize, short_lived_results, start_session

log = logging.getLogger(__name__)

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(percent=80, shingle_words=5)
# Low enough to catch a 50-word passage, even if the words are short.
MIN_PASSAGE_BYTES = 200


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(repartition_small_input(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest ID per group. Documents with no words are kept."""
    return drop_near_duplicates(
        repartition_small_input(docs), NEAR_DUPLICATE_SIMILARITY
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages, drop blank or null results, and recompute ``n_chars``."""
    cleaned_docs = remove_repeated_spans(
        repartition_small_input(docs), MIN_PASSAGE_BYTES
    )
    return cleaned_docs.filter(col("text").rlike(r"\S")).withColumn(
        "n_chars", length("text").cast("long")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Documents with no words are kept."""
    return drop_contaminated(
        repartition_small_input(docs), read_table(spark, sf_dir, BENCHMARK)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs and whether they round-trip to its text. Null text is treated as empty."""
    return encode_and_decode(
        repartition_small_input(docs), resolve_vocabulary_path(MULTILINGUAL_RANKS_FILE)
    ).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == text_bytes()).alias("decodes_to_text"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage under ``work_dir`` so that a later call can resume.

    Each stage writes to a new directory, recorded in ``stages.json`` once the write completes. An interrupted stage
    is rerun, and no output is overwritten. A ``work_dir`` is tied to one input, which must not change while it is in use.
    """
    files = Files(spark)
    manifest_path = f"{work_dir}/stages.json"
    input_path = files.qualified(str(sf_dir))
    manifest = (
        json.loads(files.read_text(manifest_path))
        if files.exists(manifest_path)
        else {"input": input_path, "finished": {}}
    )
    if manifest["input"] != input_path:
        raise ValueError(f"{work_dir} holds the work on {manifest['input']}")
    docs = read_table(spark, sf_dir, DOCUMENTS)
    checkpoints = manifest["finished"]
    for name, stage in STAGES:
        if name not in checkpoints:
            stage_dir = f"{name}-{uuid.uuid4().hex}"
            with short_lived_results(spark):
                stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{stage_dir}")
            checkpoints[name] = stage_dir
            files.swap_text(manifest_path, json.dumps(manifest, indent=1))
        docs = spark.read.parquet(f"{work_dir}/{checkpoints[name]}")
        log.info(
            "%s: %d documents in %s/%s", name, docs.count(), work_dir, checkpoints[name]
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Turn raw documents into training tokens. After a stop, run it again."
    )
    parser.add_argument(
        "tables", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "work_dir",
        help="a shared folder for the stages' results; the last stage's are the tokens",
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    run_with_checkpoints(start_session("corpus pipeline"), args.tables, args.work_dir)


if __name__ == "__main__":
    main()
