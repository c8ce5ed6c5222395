"""Split growing tables into numbered batches so that a job processes each row exactly once."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.operators.relational import union_all
from peerwatch.sources.files import Journal, exists, get_file_versions, rename
from peerwatch.sources.inputs import read_table_files, resolve_table_path
from peerwatch.sources.schemas import TABLES, validate_table_schema, to_ddl

_BATCH_COLUMN = "batch"


class IncrementalBatches:
    """Incremental input batches for one job, staged under `<folder>/<table>`.

    New rows are detected by file, not by timestamp or ID, so they may arrive arbitrarily late. If
    files were only added, only those files are read. If a known file was rewritten or deleted, e.g.
    by compaction, the table is diffed against the staged rows, preserving duplicates. Rows deleted
    from the input remain in their batches.

    Staged rows become visible only after the journal commit, so a batch ID refers to the same rows
    after a restart. `columns` maps each table to the columns the job needs; `arrival` is the
    non-null column used to split new rows into batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Mapping[str, Sequence[str]],
        arrival: str,
    ):
        self._spark = spark
        self._folder = folder
        self._columns = columns
        self._arrival = arrival
        self._journal = Journal(spark, f"{folder}/_journal")

    def take_evenly(self, input_dir: str, num_batches: int) -> range:
        """Call `take`, splitting the new rows into `num_batches` batches of roughly equal size."""
        quantiles = F.lit(
            [index / num_batches for index in range(1, num_batches)]
        ).cast("array<double>")
        return self.take(input_dir, F.percentile_approx(self._arrival, quantiles, 1000))

    def take(self, input_dir: str, boundaries_expr: Column) -> range:
        """Stage new rows as batches and return the IDs of all batches so far.

        `boundaries_expr` aggregates the new rows into an ascending array of arrival values, each
        the inclusive upper bound of a batch.
        """
        self._publish()
        paths = {
            table: resolve_table_path(self._spark, input_dir, table)
            for table in self._columns
        }
        file_versions = {
            table: get_file_versions(self._spark, path) for table, path in paths.items()
        }
        if file_versions != self._journal.latest.get("files"):
            new_dfs = {
                table: self._new_rows(table, paths[table], file_versions[table])
                for table in paths
            }
            boundaries = self._batch_ends(new_dfs, boundaries_expr)
            staging_dir = f"_draft-{uuid.uuid4().hex}"
            for table, df in new_dfs.items():
                self._write_batches(
                    df, boundaries, f"{self._folder}/{staging_dir}/{table}"
                )
            totals = [*self._totals, self._totals[-1] + len(boundaries) + 1]
            self._journal.record(
                {"files": file_versions, "totals": totals, "draft": staging_dir}
            )
            self._publish()
        return range(self._totals[-1])

    def batch(self, table: str, batch_id: int) -> DataFrame:
        """Return a table's rows for one batch. The result may be empty."""
        ingest_version = sum(total <= batch_id for total in self._totals)
        path = (
            f"{self._intake_folder(table, ingest_version)}/{_BATCH_COLUMN}={batch_id}"
        )
        return self._copies(table, [path] if exists(self._spark, path) else [])

    def newest_files(self, table: str) -> list[str]:
        """Return the files staged by the latest ingest."""
        return self._copies(
            table, [self._intake_folder(table, self._journal.version)]
        ).inputFiles()

    @property
    def _totals(self) -> list[int]:
        """Cumulative batch counts: zero, then the total after each ingest."""
        return self._journal.latest.get("totals", [0])

    def _intake_folder(self, table: str, ingest_version: int) -> str:
        return f"{self._folder}/{table}/intake-{ingest_version}"

    def _copies(self, table: str, paths: Sequence[str]) -> DataFrame:
        schema = to_ddl({name: TABLES[table][name] for name in self._columns[table]})
        return (
            self._spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _new_rows(
        self, table: str, path: str, file_versions: Mapping[str, list[int]]
    ) -> DataFrame:
        known_versions = self._journal.latest.get("files", {}).get(table, {})
        is_append_only = all(
            file_versions.get(name) == version
            for name, version in known_versions.items()
        )
        files_to_read = [
            name
            for name in file_versions
            if name not in known_versions or not is_append_only
        ]
        if not files_to_read:
            return self._copies(table, [])
        df = read_table_files(self._spark, path, table, files_to_read)
        df = validate_table_schema(df, table, self._columns[table]).select(
            *self._columns[table]
        )
        if is_append_only:
            return df
        ingest_paths = [
            self._intake_folder(table, index + 1)
            for index in range(self._journal.version)
        ]
        return df.exceptAll(self._copies(table, ingest_paths))

    def _batch_ends(
        self, new_dfs: Mapping[str, DataFrame], boundaries_expr: Column
    ) -> list[str]:
        """Return batch boundaries as strings, so any type round-trips in any local time zone."""
        arrival = F.col(self._arrival)
        summary_df = union_all(df.select(arrival) for df in new_dfs.values()).agg(
            boundaries_expr.alias("cuts"),
            F.min(arrival).alias("oldest"),
            F.count_if(arrival.isNull()).alias("unplaced"),
        )
        in_range_boundaries = F.filter(
            "cuts", lambda boundary: boundary >= F.col("oldest")
        ).cast("array<string>")
        boundaries, null_count = summary_df.select(
            in_range_boundaries, "unplaced"
        ).first()
        if null_count:
            raise ValueError(
                f"{null_count} rows have no {self._arrival} and would be in no batch"
            )
        return boundaries or []

    def _write_batches(
        self, df: DataFrame, boundaries: Sequence[str], path: str
    ) -> None:
        """Write all batches in one pass. If there is only one, it gets a file even when empty."""
        first_batch_id = self._totals[-1]
        arrival = F.col(self._arrival)
        if not boundaries:
            df.write.parquet(f"{path}/{_BATCH_COLUMN}={first_batch_id}")
            return
        dtype = df.schema[self._arrival].dataType
        batch_id = first_batch_id + sum(
            (arrival > F.lit(boundary).cast(dtype)).cast("int")
            for boundary in boundaries
        )
        df.withColumn(_BATCH_COLUMN, batch_id).write.partitionBy(_BATCH_COLUMN).parquet(
            path
        )

    def _publish(self) -> None:
        """Move the latest committed batches into place, completing any interrupted publish."""
        for table in self._columns if self._journal.latest else ():
            target_path = self._intake_folder(table, self._journal.version)
            if not exists(self._spark, target_path):
                staging_path = f"{self._folder}/{self._journal.latest['draft']}/{table}"
                rename(self._spark, staging_path, target_path)
