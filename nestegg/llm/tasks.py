"""Helpers for applying Python functions to texts, rows and groups in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence, Sized
from itertools import chain, groupby, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from nestegg.llm.columns import with_struct_fields
from nestegg.session import set_defaults, ship_package

# Texts use far more memory as Python objects, so send workers smaller batches than the default.
WORKER_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 2**20)}
ROWS_PER_BATCH = 1_024


def with_batch_results(
    df: DataFrame,
    func: Callable[[pa.Array], list[pa.Array]],
    input_col: Column,
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to each batch of ``input_col`` values."""
    _prepare_workers(df.sparkSession)
    result_type = StructType.fromDDL(schema)

    def apply(values: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(func(values), result_type.names)

    return with_struct_fields(df, arrow_udf(apply, result_type)(input_col))


def with_row_results(
    df: DataFrame, func: Callable[..., tuple], input_col: Column, schema: str
) -> DataFrame:
    """Like ``with_batch_results``, but ``func`` maps a single value to a tuple."""
    arrow_type = to_arrow_type(StructType.fromDDL(schema))

    def apply(values: pa.Array) -> list[pa.Array]:
        return pa.array(
            [func(value) for value in values.to_pylist()], arrow_type
        ).flatten()

    return with_batch_results(df, apply, input_col, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, without holding the full input or output in memory."""
    _prepare_workers(df.sparkSession)
    arrow_type = to_arrow_type(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*(column.to_pylist() for column in batch.columns)) for batch in batches
        )
        for results in chunks(func(rows), ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(results, arrow_type))

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema: str,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Call ``func`` with each group's key and an iterator over its rows' non-key values, sorted by ``order_by``."""
    num_keys = len(keys)

    def apply(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(rows, lambda row: row[:num_keys]):
            yield from func(key, (row[num_keys:] for row in group))

    sorted_df = (
        df.select(*keys, *df.drop(*keys).columns)
        .repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
    )
    return map_rows(sorted_df, apply, schema)


def chunks(items: Iterable, size: int) -> Iterator[list]:
    """Yield ``items`` in lists of length ``size``; the last may be shorter."""
    iterator = iter(items)
    while chunk := list(islice(iterator, size)):
        yield chunk


class WordCache(dict):
    """A bounded cache where ``cache[word]`` returns ``func(word)``. Only short words are cached.

    When it is full, the newest half is evicted, because frequent words tend to be seen early.
    """

    LONGEST_WORD = 48

    def __init__(self, func: Callable, capacity: int = 300_000):
        self._function = func
        self._capacity = capacity

    def __missing__(self, word: Sized):
        result = self._function(word)
        if len(word) <= self.LONGEST_WORD:
            if len(self) >= self._capacity:
                while len(self) > self._capacity // 2:
                    self.popitem()
            self[word] = result
        return result


class BatchCache:
    """An Arrow-backed cache where ``cache(words)`` returns ``func(word)`` for each word.

    Entries use a fifth of the memory they would in a dict. When the cache exceeds ``max_bytes``, the newest
    entries are evicted, because frequent words tend to be seen early.
    """

    def __init__(
        self, func: Callable[[str], object], result_type: pa.DataType, max_bytes: int
    ):
        self._function, self._max_bytes = func, max_bytes
        self._schema = pa.schema({"word": pa.string(), "result": result_type})
        self._known: list[pa.RecordBatch] = []

    def __call__(self, words: pa.StringArray) -> pa.Array:
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary
        cached = pa.Table.from_batches(self._known, self._schema)
        hits = cached.filter(pc.is_in(cached["word"], distinct_words))
        misses = distinct_words.filter(
            pc.invert(pc.is_in(distinct_words, hits["word"]))
        )
        new_entries = pa.record_batch(
            [misses, list(map(self._function, misses.to_pylist()))], schema=self._schema
        )
        self._remember(new_entries)
        results = pa.concat_batches([*hits.to_batches(), new_entries])
        return results["result"].take(
            pc.index_in(distinct_words, results["word"]).take(encoded.indices)
        )

    def _remember(self, new_entries: pa.RecordBatch) -> None:
        if self._known and self._known[-1].num_rows < ROWS_PER_BATCH:
            new_entries = pa.concat_batches([self._known.pop(), new_entries])
        self._known.append(new_entries)
        if self.nbytes > self._max_bytes:
            while self.nbytes > self._max_bytes // 2:
                self._known.pop()

    @property
    def nbytes(self) -> int:
        return sum(batch.get_total_buffer_size() for batch in self._known)


def _prepare_workers(spark: SparkSession) -> None:
    set_defaults(spark, WORKER_SETTINGS)
    ship_package(spark)
