"""Live database sources. Connection settings are always supplied by the caller."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from nestegg.functions.documents import to_documents
from nestegg.functions.times import with_utc_timestamps
from nestegg.session import configure_session
from nestegg.sources import SchemaDriftError


def build_uuid_range_predicates(column: str, num_partitions: int) -> list[str]:
    """Build SQL predicates that split a lowercase UUID column into ``num_partitions`` ranges covering every row.

    Random UUIDs are evenly distributed across the ranges, each range is a primary key index scan, and a row
    cannot move between ranges during the read.
    """
    bounds = [
        f"'{index * 16**8 // num_partitions:08x}-0000-0000-0000-000000000000'"
        for index in range(1, num_partitions)
    ]
    if not bounds:
        return ["1 = 1"]
    inner_predicates = [
        f"{column} >= {lower} AND {column} < {upper}"
        for lower, upper in zip(bounds, bounds[1:])
    ]
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *inner_predicates,
        f"{column} >= {bounds[-1]}",
    ]


@dataclass(frozen=True)
class JdbcSource:
    """A relational table, partitioned by its UUID key and read over ``connections`` parallel connections.

    The sync's time filter is pushed down to the database. ``properties`` holds the user, the password
    and any other options for Spark's JDBC reader.

    A row may be timestamped before a run but become visible only after that run's read. Syncs therefore look back
    by ``commit_lag_minutes``, which must cover the longest transaction plus the database's clock skew.
    """

    url: str = field(repr=False)
    table: str
    key: str
    connections: int = 8
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    commit_lag_minutes: float = 60

    def read(self, spark: SparkSession) -> DataFrame:
        # Avoid converting naive timestamps through the JVM time zone, and stream rows instead of buffering them.
        properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.properties,
        }
        predicates = build_uuid_range_predicates(self.key, self.connections)
        df = configure_session(spark).read.jdbc(
            self.url, self.table, predicates=predicates, properties=properties
        )
        return with_utc_timestamps(df.toDF(*(name.lower() for name in df.columns)))


@dataclass(frozen=True)
class DocumentStoreSource:
    """A document collection read through a Spark connector installed on the cluster, such as ``mongodb``.

    The connector must be configured to return each document's JSON text in ``document_column``. Typed columns are
    rejected: a shared schema loses null fields and mixed types, so unchanged users would be detected as changed.
    """

    options: Mapping[str, str] = field(repr=False)
    connector: str = "mongodb"
    document_column: str = "document"

    def read(self, spark: SparkSession) -> DataFrame:
        df = spark.read.format(self.connector).options(**self.options).load()
        if (self.document_column, "string") not in df.dtypes:
            raise SchemaDriftError(
                f"{self.connector} must deliver the JSON text in a column {self.document_column}"
            )
        return to_documents(df.select(self.document_column))
