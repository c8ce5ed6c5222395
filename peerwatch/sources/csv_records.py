"""Splittable CSV record reader that supports newlines inside quoted fields.

Spark's `multiLine` reader assigns a whole file to one task. This module instead reads lines from
byte-range splits. Whether a line ends inside quotes depends only on its text and its initial quote
state, so each line either *sets* that state, *flips* it or leaves it unchanged. A first pass
divides the splits into blocks of lines and computes each block's net state transition, which gives
the initial state of every block. Only blocks containing part of a multiline record are shuffled
and reassembled, a few per task; all other blocks pass through without a shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from peerwatch.functions.csv_text import is_full_match, strip_bom_and_cr
from peerwatch.functions.payments import indicator
from peerwatch.operators.grouping import rows_per_task, repartition_by_keys
from peerwatch.sources.scratch import materialize

# A quote opens a quoted field only at the start of the field; stray quotes elsewhere are literal.
_OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'(?:(?:{_OPEN_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTED_FIELD_PATTERN}'
)
_BLOCK_KEY = ["file", "range", "block"]
_MAX_BROADCAST_BYTES = 64 << 20
# Keeps blocks small enough to distribute evenly, but large enough that each split has only a few.
_BLOCK_TASK_FRACTION = 0.1
# Record reassembly holds each line in several sort and window buffers at once.
_COPIES_PER_LINE = 4


class CsvRecords:
    """Reads the distinct `headers` and raw records of CSV files, without trailing line endings.

    A file's header is its first non-blank line. Blank lines between records are skipped.
    """

    def __init__(self, spark: SparkSession, paths: str | Sequence[str]):
        lines_df = spark.read.text(paths, lineSep="\n").select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("range"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("text"),
        )
        lines_per_block = math.ceil(rows_per_task(lines_df) * _BLOCK_TASK_FRACTION)
        self._lines = lines_df.withColumn(
            "block", F.expr(f"place div {lines_per_block}")
        )
        self._blocks = materialize(_summarise_blocks(self._lines), "csv-blocks")
        size_bytes = F.sum(F.octet_length(F.concat_ws("", "*"))).alias("size")
        lines_to_reassemble = F.sum(
            F.when(F.col("is_broken"), F.col("lines")).otherwise(0)
        ).alias("broken")
        header_stats = (
            self._blocks.groupBy("header")
            .agg(size_bytes, lines_to_reassemble)
            .collect()
        )
        self.headers: list[str] = sorted(
            row.header for row in header_stats if row.header is not None
        )
        self._lines_to_join = sum(row.broken for row in header_stats)
        if sum(row.size for row in header_stats) <= _MAX_BROADCAST_BYTES:
            self._blocks = F.broadcast(self._blocks)

    def read(self) -> DataFrame:
        """Return each `record` with the `header` of its source file."""
        lines_df = self._lines.join(self._blocks, _BLOCK_KEY).where(
            "place != header_place"
        )
        records_df = lines_df.where(~F.col("is_broken")).select("header", "text")
        if self._lines_to_join:
            records_df = records_df.union(
                _reassemble_records(lines_df.where("is_broken"), self._lines_to_join)
            )
        text = F.col("text")
        record = F.when(
            text.endswith("\r"), F.left(text, F.length(text) - 1)
        ).otherwise(text)
        return records_df.where(~_is_blank()).select("header", record.alias("record"))


def _is_blank() -> Column:
    return F.col("text").isin("", "\r")


def _with_quote_transitions(lines_df: DataFrame) -> DataFrame:
    """Add each line's quote state transition.

    `sets` is the state the line forces (1 inside quotes, 0 outside, null if it forces neither).
    `flips` indicates whether the line toggles the state.
    """
    text = F.col("text")
    ends_in_quotes = [
        is_full_match(F.concat(F.lit(prefix), text), _ENDS_IN_QUOTES_PATTERN)
        for prefix in ("", '"')
    ]
    end_if_unquoted = F.col("ends")[0]
    end_if_quoted = F.col("ends")[1]
    return lines_df.withColumn(
        "ends", F.when(text.contains('"'), F.array(*ends_in_quotes))
    ).withColumns(
        {
            "sets": F.when(
                end_if_unquoted == end_if_quoted, end_if_unquoted.cast("int")
            ),
            "flips": indicator(end_if_unquoted & ~end_if_quoted),
        }
    )


def _with_quote_states(
    df: DataFrame, window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add the quote state `before` and `after` each row: the last state set, plus flips, mod 2."""
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    flip_counts_df = df.withColumn("flipped", F.sum("flips").over(running_window))
    prior_flips = F.col("flipped") - F.col("flips")
    base_state = F.last(F.col("sets") + prior_flips, ignorenulls=True).over(
        running_window
    )
    states_df = flip_counts_df.withColumn(
        "after", (F.coalesce(base_state, initial_state) + F.col("flipped")) % 2
    )
    return states_df.withColumn(
        "before", F.coalesce(F.lag("after").over(window), initial_state)
    )


def _summarise_blocks(lines_df: DataFrame) -> DataFrame:
    """Return each block's `header`, number of `lines` and `initial` quote state.

    `is_broken` flags blocks that contain part of a multiline record.
    """
    position = F.col("place")
    is_header_candidate = (F.col("range") == 0) & ~_is_blank()
    blocks_df = (
        _with_quote_transitions(lines_df)
        .groupBy(*_BLOCK_KEY)
        .agg(
            F.count("*").alias("lines"),
            F.max(F.when(F.isnotnull("sets"), F.struct("place", "sets"))).alias(
                "last_set"
            ),
            F.collect_list(F.when(F.col("flips") == 1, position)).alias("flip_places"),
            F.bool_or(F.col("ends")[0]).alias("opens"),
            F.min(F.when(is_header_candidate, F.struct("place", "text"))).alias(
                "first"
            ),
        )
    )
    flips_after_set = F.filter(
        "flip_places", lambda pos: pos > F.coalesce("last_set.place", F.lit(-1))
    )
    transitions_df = blocks_df.withColumns(
        {"sets": F.col("last_set.sets"), "flips": F.size(flips_after_set)}
    )
    file_window = Window.partitionBy("file").orderBy("range", "block")
    states_df = _with_quote_states(transitions_df, file_window, F.lit(0))
    return states_df.withColumn(
        "first", F.first("first", ignorenulls=True).over(file_window)
    ).select(
        *_BLOCK_KEY,
        "lines",
        strip_bom_and_cr(F.col("first.text")).alias("header"),
        F.col("first.place").alias("header_place"),
        F.col("before").alias("initial"),
        ((F.col("before") == 1) | F.col("opens").eqNullSafe(True)).alias("is_broken"),
    )


def _reassemble_records(lines_df: DataFrame, line_count: int) -> DataFrame:
    """Merge lines within blocks, then partial records (at most two per block) across blocks."""
    repartitioned_df = repartition_by_keys(
        lines_df, line_count * _COPIES_PER_LINE, *_BLOCK_KEY
    )
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("place")
    states_df = _with_quote_states(
        _with_quote_transitions(repartitioned_df), block_window, F.col("initial")
    )
    fragments_df = _merge_continuation_lines(states_df, _BLOCK_KEY, ["place"])
    is_complete = (F.col("before") == 0) & (F.col("after") == 0)
    cross_block_df = _merge_continuation_lines(
        fragments_df.where(~is_complete), ["file"], ["range", "place"]
    )
    return (
        fragments_df.where(is_complete)
        .select("header", "text")
        .union(cross_block_df.select("header", "text"))
    )


def _merge_continuation_lines(
    df: DataFrame, partition_keys: list[str], sort_keys: list[str]
) -> DataFrame:
    """Append each fragment that starts inside quotes to the preceding fragment."""
    record_id = F.count_if(F.col("before") == 0).over(
        Window.partitionBy(*partition_keys).orderBy(*sort_keys)
    )
    position = F.struct(*sort_keys)
    sorted_fragments = F.sort_array(F.collect_list(F.struct(*sort_keys, "text")))[
        "text"
    ]
    return (
        df.withColumn("started", record_id)
        .groupBy(*partition_keys, "header", "started")
        .agg(
            F.min("place").alias("place"),
            F.min_by("before", position).alias("before"),
            F.max_by("after", position).alias("after"),
            F.array_join(sorted_fragments, "\n").alias("text"),
        )
    )
