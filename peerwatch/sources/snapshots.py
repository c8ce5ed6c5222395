"""Parquet tables with incremental, idempotent batch updates.

Each update writes a new Parquet folder (a layer), then commits the table's active layers and
applied batch IDs to a journal. An interrupted job therefore leaves the last committed snapshot
readable, and replaying a batch is a no-op. Layers are immutable and never deleted, so previously
read DataFrames stay valid.
"""

import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from peerwatch.operators.relational import (
    join_null_safe,
    cluster_by_key,
    filter_not_null,
    union_all,
    with_group_aggregates,
)
from peerwatch.sources.files import Journal

_LAYER_COLUMN = "layer"
_WEEK_COLUMN = "week"
_BUCKET_COLUMN = "key_bucket"
_BYTES_PER_HASHED_ROW = 64
_VERSION_DIGITS = 10


def collect_distinct_dates(df: DataFrame, column: str) -> set[date]:
    """Collect a column's distinct non-null dates. The date range bounds the result size."""
    return {
        row[0]
        for row in filter_not_null(df, column).select(column).distinct().collect()
    }


@dataclass(frozen=True)
class _Layer:
    """Metadata for one data folder of a table.

    In a date-partitioned table, only rows on `dates` are active, and `whole` indicates whether
    those dates still cover the entire folder.
    """

    name: str
    generation: int = 0
    dates: list[str] | None = None
    whole: bool = True


_Scan = Callable[[Sequence[_Layer]], DataFrame]


class SnapshotTable:
    """A table whose overwrites and appends are idempotent per batch ID."""

    # Compact this many layers of one generation into a single layer of the next. This keeps both
    # write amplification and the number of layers per read logarithmic.
    FOLD_AT = 8

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._data = f"{path}/data"
        self._journal = Journal(spark, f"{path}/journal")
        self._layout_columns = {_LAYER_COLUMN: "string"}

    @property
    def exists(self) -> bool:
        return self._journal.version > 0

    @property
    def last_batch(self) -> int | None:
        """The highest committed batch ID."""
        return self._batch_ranges[-1][1] if self._batch_ranges else None

    @property
    def live_folders(self) -> list[str]:
        """Paths of the active layers. A retention job may delete all other layer folders."""
        return [self._folder(layer) for layer in self._layers]

    def includes(self, batch_id: int | None) -> bool:
        """Return whether the batch has been applied. Updates without a batch ID always apply."""
        return batch_id is not None and any(
            low <= batch_id <= high for low, high in self._batch_ranges
        )

    def read(self) -> DataFrame:
        self._journal.refresh()
        return self._rows(self._layers)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        self._update([], df, batch_id)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        self._update(self._layers, df, batch_id)

    @property
    def _layers(self) -> list[_Layer]:
        return [_Layer(**entry) for entry in self._journal.latest.get("layers", [])]

    @property
    def _batch_ranges(self) -> list[list[int]]:
        return self._journal.latest.get("batches", [])

    def _update(
        self, retained_layers: Sequence[_Layer], df: DataFrame, batch_id: int | None
    ) -> None:
        if self.includes(batch_id):
            return
        self._commit([*retained_layers, self._write(df)], df.schema, batch_id)
        while self._can_fold():
            older_layers = self._layers[: -self.FOLD_AT]
            layers_to_compact = self._layers[-self.FOLD_AT :]
            compacted_df = (
                self._rows(layers_to_compact)
                if older_layers
                else self._live(self._rows(layers_to_compact))
            )
            compacted_layer = replace(
                self._write(compacted_df),
                generation=layers_to_compact[0].generation + 1,
            )
            self._commit([*older_layers, compacted_layer], df.schema, None)

    def _live(self, df: DataFrame) -> DataFrame:
        """Filter out tombstones. This is a no-op unless overridden."""
        return df

    def _can_fold(self) -> bool:
        generations = [layer.generation for layer in self._layers[-self.FOLD_AT :]]
        return len(generations) == self.FOLD_AT and len(set(generations)) == 1

    def _commit(
        self, layers: Sequence[_Layer], schema: StructType, batch_id: int | None
    ) -> None:
        ranges: list[list[int]] = []
        for low, high in sorted(
            self._batch_ranges + ([] if batch_id is None else [[batch_id, batch_id]])
        ):
            if ranges and ranges[-1][1] + 1 == low:
                ranges[-1][1] = high
            else:
                ranges.append([low, high])
        active_layers = [asdict(layer) for layer in layers if layer.dates != []]
        self._journal.record(
            {"schema": schema.jsonValue(), "layers": active_layers, "batches": ranges}
        )

    def _folder(self, layer: _Layer) -> str:
        return f"{self._data}/{_LAYER_COLUMN}={layer.name}"

    def _write(self, df: DataFrame) -> _Layer:
        """Write a layer with a unique name that sorts after all earlier layer names."""
        layer = _Layer(
            f"v{self._journal.version + 1:0{_VERSION_DIGITS}d}-{uuid.uuid4().hex[:8]}"
        )
        partition_columns = (
            [_WEEK_COLUMN] if _WEEK_COLUMN in self._layout_columns else []
        )
        df.write.partitionBy(*partition_columns).parquet(self._folder(layer))
        return layer

    def _rows(self, layers: Sequence[_Layer]) -> DataFrame:
        """Return the table contents using only the given layers."""
        return self._scan(layers).drop(*self._layout_columns)

    def _scan(self, layers: Sequence[_Layer]) -> DataFrame:
        """Read all rows stored in the given layers, including the layout columns."""
        if not self.exists:
            raise FileNotFoundError(f"nothing has been stored in {self._data}")
        schema = StructType.fromJson(self._journal.latest["schema"])
        for name, dtype in self._layout_columns.items():
            schema.add(name, dtype)
        reader = self._spark.read.schema(schema)
        if layers:
            reader = reader.option("basePath", self._data)
        return reader.parquet(*map(self._folder, layers))


class DatePartitionedTable(SnapshotTable):
    """A table with a non-null date column. Updates read and write only the affected dates."""

    def __init__(self, spark: SparkSession, path: str, date_column: str):
        super().__init__(spark, path)
        self._date_column = date_column
        self._layout_columns[_WEEK_COLUMN] = "date"

    @property
    def dates(self) -> set[date]:
        return {
            date.fromisoformat(day) for layer in self._layers for day in layer.dates
        }

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the given dates (all by default), scanning only their weekly partitions."""
        self._journal.refresh()
        return self._rows(
            self._without(() if dates is None else self.dates.difference(dates))
        )

    def replace_dates(
        self, dates: Collection[date], df: DataFrame, batch_id: int | None = None
    ) -> None:
        """Atomically delete the existing rows for `dates` and append `df`."""
        self._update(self._without(dates), df, batch_id)

    def _without(self, dates: Collection[date]) -> list[_Layer]:
        """Return the layer metadata with the given dates excluded."""
        excluded_dates = set(map(str, dates))
        return [
            replace(
                layer,
                dates=remaining_dates,
                whole=layer.whole and remaining_dates == layer.dates,
            )
            for layer in self._layers
            if (
                remaining_dates := [
                    day for day in layer.dates if day not in excluded_dates
                ]
            )
        ]

    def _write(self, df: DataFrame) -> _Layer:
        """Write weekly partitions sorted by date. Daily partitions would create many small files."""
        with_week_df = df.withColumn(_WEEK_COLUMN, F.trunc(self._date_column, "week"))
        layer = super()._write(
            cluster_by_key(with_week_df, _WEEK_COLUMN, self._date_column)
        )
        written_df = self._spark.read.schema(with_week_df.schema).parquet(
            self._folder(layer)
        )
        return replace(
            layer,
            dates=sorted(
                map(str, collect_distinct_dates(written_df, self._date_column))
            ),
        )

    def _rows(self, layers: Sequence[_Layer]) -> DataFrame:
        full_layers_df = self._scan([layer for layer in layers if layer.whole])
        partial_layer_dfs = [
            self._scan([layer]).where(self._is_in(layer))
            for layer in layers
            if not layer.whole
        ]
        return union_all([full_layers_df, *partial_layer_dfs]).drop(
            *self._layout_columns
        )

    def _is_in(self, layer: _Layer) -> Column:
        return _date_predicate(
            self._date_column, [date.fromisoformat(day) for day in layer.dates]
        )


class KeyedLog(SnapshotTable):
    """An append-only table optimised for lookups by non-null `keys`.

    Rows are clustered by the optional `date_column`, which must be one of the keys, then by a hash
    bucket of the first key. Lookups push date and bucket predicates down to the scan, so rows in
    other dates and buckets are neither shuffled nor rewritten.
    """

    KEY_BUCKETS = 4096
    # Broadcast lookup keys up to this size to avoid shuffling the stored rows.
    MAX_BROADCAST_KEY_BYTES = 32 << 20

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        date_column: str | None = None,
    ):
        super().__init__(spark, path)
        self._keys = list(keys)
        self._date_column = date_column
        self._layout_columns = {_BUCKET_COLUMN: "integer", _LAYER_COLUMN: "string"}
        if date_column:
            self._layout_columns[_WEEK_COLUMN] = "date"

    def read(
        self,
        matching: DataFrame | None = None,
        date_range: tuple[date, date] | None = None,
    ) -> DataFrame:
        """Read all rows, or semi-join them with `matching` on the key columns it contains.

        `matching` must contain the first key. `date_range` limits that lookup to an inclusive
        start and end date.
        """
        self._journal.refresh()
        if matching is None:
            return self._live(self._rows(self._layers))
        join_keys = [key for key in self._keys if key in matching.columns]
        day = F.lit(None).cast("date")
        if self._date_column in join_keys:
            day, matching = F.col(self._date_column), self._on_stored_dates(matching)
        lookup_df = matching.select(*join_keys).distinct()
        row_bytes = F.octet_length(F.concat_ws("", *join_keys)) + _BYTES_PER_HASHED_ROW
        buckets, dates, key_bytes = matching.agg(
            F.collect_set(self._bucket()),
            F.collect_set(day),
            F.least(
                F.sum(row_bytes),
                F.max(row_bytes) * F.approx_count_distinct(F.xxhash64(*join_keys)),
            ),
        ).first()
        # A filter that matches most buckets costs more to evaluate than data skipping saves.
        is_selective = len(buckets) < self.KEY_BUCKETS / 2
        scan_filter = (
            _is_among(_BUCKET_COLUMN, map(str, buckets))
            if is_selective
            else F.lit(True)
        )
        if dates:
            scan_filter &= _date_predicate(self._date_column, dates)
        if date_range:
            scan_filter &= F.col(_WEEK_COLUMN).between(*map(_week_start, date_range))
            scan_filter &= F.col(self._date_column).between(*date_range)
        if (key_bytes or 0) <= self.MAX_BROADCAST_KEY_BYTES:
            lookup_df = F.broadcast(lookup_df)

        def scan_matching(layers: Sequence[_Layer]) -> DataFrame:
            return join_null_safe(
                self._scan(layers).where(scan_filter), lookup_df, join_keys, "left_semi"
            )

        return self._live(self._current(self._layers, scan_matching)).drop(
            *self._layout_columns
        )

    def _on_stored_dates(self, df: DataFrame) -> DataFrame:
        """Filter `df` to dates present in the table to avoid shuffling rows that cannot match."""
        column = self._date_column
        stored_df = self._scan(self._layers).where(
            _date_predicate(column, collect_distinct_dates(df, column))
        )
        common_dates = collect_distinct_dates(stored_df, column)
        return df.where(_is_among(column, (f"DATE '{day}'" for day in common_dates)))

    def _bucket(self) -> Column:
        return F.pmod(
            F.xxhash64(F.col(self._keys[0]).cast("string")), self.KEY_BUCKETS
        ).cast("int")

    def _write(self, df: DataFrame) -> _Layer:
        bucketed_df = df.withColumn(_BUCKET_COLUMN, self._bucket())
        if not self._date_column:
            return super()._write(cluster_by_key(bucketed_df, _BUCKET_COLUMN))
        bucketed_df = bucketed_df.withColumn(
            _WEEK_COLUMN, F.trunc(self._date_column, "week")
        )
        return super()._write(
            cluster_by_key(bucketed_df, _WEEK_COLUMN, self._date_column, _BUCKET_COLUMN)
        )

    def _rows(self, layers: Sequence[_Layer]) -> DataFrame:
        return self._current(layers, self._scan).drop(*self._layout_columns)

    def _current(self, layers: Sequence[_Layer], scan: _Scan) -> DataFrame:
        """Read the layers with `scan` and return the current rows. A log keeps all of them."""
        return scan(layers)


class KeyedTable(KeyedLog):
    """A merge-on-read table in which each key's rows come from the latest layer containing it.

    A row with a null `value_column` is a tombstone that deletes older rows with the same key.
    Tombstones are excluded from reads and purged when compacted into the oldest layer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        date_column: str | None = None,
        value_column: str | None = None,
    ):
        super().__init__(spark, path, keys, date_column)
        self._value_column = value_column

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert `df`, replacing all existing rows with matching keys."""
        self.append(df, batch_id)

    def _live(self, df: DataFrame) -> DataFrame:
        return filter_not_null(df, self._value_column) if self._value_column else df

    def _current(self, layers: Sequence[_Layer], scan: _Scan) -> DataFrame:
        """Return the latest layer's rows plus older rows not superseded by a later layer."""
        latest_layer_df = scan(layers[-1:])
        if len(layers) < 2:
            return latest_layer_df
        version = F.substring(_LAYER_COLUMN, 2, _VERSION_DIGITS).cast("long")
        latest_versions_df = (
            scan(layers[1:]).groupBy(*self._keys).agg(F.max(version).alias("_latest"))
        )
        older_df = scan(layers[:-1]).join(latest_versions_df, self._keys, "left")
        unchanged_df = older_df.where(
            F.isnull("_latest") | (version == F.col("_latest"))
        )
        return latest_layer_df.unionByName(unchanged_df.drop("_latest"))


def _week_start(day: date) -> date:
    return day - timedelta(days=day.weekday())


def _is_among(column: str, literals: Iterable[str]) -> Column:
    """Build an IN predicate as SQL; `isin` would make a JVM call for each of thousands of values."""
    in_list = ", ".join(sorted(literals))
    return F.expr(f"`{column}` IN ({in_list})") if in_list else F.lit(False)


def _date_predicate(column: str, dates: Collection[date]) -> Column:
    """Build a predicate that matches the given dates and prunes weekly partitions."""
    week_filter = _is_among(
        _WEEK_COLUMN, {f"DATE '{_week_start(day)}'" for day in dates}
    )
    return week_filter & _is_among(column, (f"DATE '{day}'" for day in dates))
