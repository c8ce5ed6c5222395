"""DataFrame helpers shared by the text operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from peerwatch.llm.shipping import ship_package
from peerwatch.llm.spans import SPACE_CLASS, block_slices

MAX_BROADCAST_BYTES = 32 << 20
# Estimated size of a row with a few numeric columns in a broadcast hash table.
SLIM_ROW_BYTES = 96

Batches = Iterable[pa.RecordBatch]


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def word_count() -> Column:
    """Count the words in `text` natively in the JVM."""
    return F.regexp_count(text_or_empty(), F.lit(f"[^{SPACE_CLASS}]+")).cast("long")


def unique_column_name(df: DataFrame, label: str) -> str:
    """Return a temporary column name that is not a substring of any existing column name."""
    name = f"{label}_"
    while any(name in column.lower() for column in df.columns):
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add the named struct fields as columns, replacing any existing columns of the same name."""
    temp_col = unique_column_name(df, "record")
    fields = {name: F.col(temp_col)[name] for name in names}
    return df.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def with_text_results(
    df: DataFrame,
    compute: Callable[..., Mapping],
    schema: pa.Schema,
    *extra_columns: Column | str,
) -> DataFrame:
    """Apply `compute` to each block of texts and add the named columns it returns.

    Only `text` and `extra_columns` are serialized to Python, and no shuffle is needed.
    """

    def compute_results(*columns: pa.Array) -> pa.Array:
        blocks = (
            pa.record_batch(
                compute(*(column[block] for column in columns)), schema=schema
            )
            for block in block_slices(columns[0])
        )
        return pa.concat_arrays([block.to_struct_array() for block in blocks])

    ship_package(df.sparkSession)
    # Mark the UDF nondeterministic, or Spark inlines it into every downstream filter on its output.
    results_udf = F.arrow_udf(
        compute_results, from_arrow_schema(schema)
    ).asNondeterministic()
    return with_struct_fields(df, results_udf("text", *extra_columns), schema.names)


def map_batches(
    df: DataFrame, step: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply `step` with `mapInArrow`, given the Arrow schema of its output batches."""
    ship_package(df.sparkSession)
    return df.mapInArrow(step, from_arrow_schema(schema))


def records(batches: Batches) -> Iterator[dict]:
    """Yield each row as a dict, converting the batches to Python objects in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), 64):
            yield from batch[start : start + 64].to_pylist()


def records_to_batches(
    rows: Iterable[dict],
    schema: pa.Schema,
    size: Callable[[dict], int] = lambda row: 256,
) -> Batches:
    """Group rows into batches of about 1 MB, using `size` for row bytes. Inverse of `records`."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += size(row)
        if buffer_bytes >= 1 << 20:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_and_sort(
    df: DataFrame, keys: Sequence[str], *sort_columns: Column | str
) -> DataFrame:
    """Repartition by `keys` and sort within partitions so tasks can stream each group in order.

    The partition count is explicit because AQE coalesces by byte size and would otherwise merge
    partitions that are small but slow to process.
    """
    return df.repartition(shuffle_partitions(df), *keys).sortWithinPartitions(
        *keys, *sort_columns
    )


def broadcast_if_small(df: DataFrame, extra_bytes: Column | int = 0) -> DataFrame:
    """Broadcast a materialized DataFrame if its estimated size fits; larger ones use shuffle joins."""
    estimated_bytes = df.agg(F.sum(F.lit(SLIM_ROW_BYTES) + extra_bytes)).first()[0] or 0
    return F.broadcast(df) if estimated_bytes <= MAX_BROADCAST_BYTES else df


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)
