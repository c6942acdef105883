"""File sources: Parquet tables, JSON Lines exports and folders that continuously receive new files."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from nestegg.functions.documents import to_documents
from nestegg.functions.times import now, with_utc_timestamps
from nestegg.jvm import Files, estimate_input_bytes
from nestegg.session import configure_session
from nestegg.sources import SchemaDriftError
from nestegg.tables import Table

Receipt = Mapping[str, str]
# Timestamp format for Spark's modifiedBefore and modifiedAfter options, interpreted in the session time zone.
_FILE_TIME = "%Y-%m-%dT%H:%M:%S"


def read_parquet(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read Parquet with the declared schema, interpreting naive timestamps as UTC."""
    return with_utc_timestamps(
        configure_session(spark).read.schema(table.ddl).parquet(location)
    )


def stream_parquet(
    spark: SparkSession, location: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file, or the files arriving in a folder, as a stream with the declared schema."""
    reader = configure_session(spark).readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Files(spark).is_file(location):
        # The file stream source accepts a folder or a glob but not a single file, so turn the file name into a glob.
        location = re.sub(r"[^/]+$", r"{\g<0>}", location)
    return with_utc_timestamps(reader.parquet(location))


@dataclass(frozen=True)
class ParquetSource:
    """A Parquet copy of a source table. Fails on schema drift rather than ignore new columns or null dropped ones."""

    location: str
    table: Table

    def read(self, spark: SparkSession) -> DataFrame:
        self._check_columns(spark)
        return read_parquet(spark, self.location, self.table)

    def read_with_receipt(
        self, spark: SparkSession, previous_receipt: Receipt | None
    ) -> tuple[DataFrame, Receipt]:
        """Like ``read``, but skip schema validation for the files covered by ``previous_receipt``.

        A receipt holds a cutoff time and a digest of the files modified before it. A copied file may arrive with
        an old modification time; the digest then differs, and all files are validated.
        """
        cutoff = now().strftime(_FILE_TIME)
        receipt = {"before": cutoff, "digest": self._digest(spark, cutoff)}
        if previous_receipt and previous_receipt["digest"] == self._digest(
            spark, previous_receipt["before"]
        ):
            modified_after = datetime.fromisoformat(
                previous_receipt["before"]
            ) - timedelta(seconds=1)
            self._check_columns(
                spark, modifiedAfter=modified_after.strftime(_FILE_TIME)
            )
        else:
            self._check_columns(spark)
        return read_parquet(spark, self.location, self.table), receipt

    def _check_columns(self, spark: SparkSession, **file_filter: str) -> None:
        if file_filter and not self._listed(spark, **file_filter).inputFiles():
            return
        actual_columns = (
            spark.read.options(mergeSchema=True, **file_filter)
            .parquet(self.location)
            .columns
        )
        drifted_columns = sorted(set(actual_columns) ^ set(self.table.columns))
        if drifted_columns:
            raise SchemaDriftError(
                f"{self.location} differs from the declared {self.table.name} in {drifted_columns}"
            )

    def _digest(self, spark: SparkSession, cutoff: str) -> str:
        older_df = self._listed(spark, modifiedBefore=cutoff)
        return sha256(
            repr(
                (
                    self.table.ddl,
                    sorted(older_df.inputFiles()),
                    estimate_input_bytes(older_df),
                )
            ).encode()
        ).hexdigest()

    def _listed(self, spark: SparkSession, **file_filter: str) -> DataFrame:
        """Return a DataFrame over files filtered by modification time. The declared schema avoids opening them."""
        return (
            configure_session(spark)
            .read.schema(self.table.ddl)
            .options(**file_filter)
            .parquet(self.location)
        )


@dataclass(frozen=True)
class JsonLinesSource:
    """An export of a document collection, one JSON document per line."""

    location: str

    def read(self, spark: SparkSession) -> DataFrame:
        return to_documents(spark.read.text(self.location).select("value"))
