"""Run analyst-supplied Spark SQL files against the input tables."""

import logging
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.functions.numbers import exact_sum, total
from peerwatch.operators.relational import union_all
from peerwatch.plans.entities import ENTITY_TYPES
from peerwatch.plans.ledger import SCORING_INPUT_COLUMNS
from peerwatch.session import run_concurrently
from peerwatch.sources.inputs import has_table, read_tables
from peerwatch.sources.outputs import save_csv
from peerwatch.sources.schemas import TABLES
from peerwatch.sources.scratch import resolve_output_folder

logger = logging.getLogger(__name__)

BUNDLED_SQL_DIR = Path(__file__).with_name("spark_sql")


def run_sql_files(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    sql_files: Mapping[str, str | Path],
    output_dir: str,
) -> dict[str, DataFrame]:
    """Register `tables` as temp views and save each SQL file's result as CSV, named by its key."""
    queries = {
        name: Path(path).read_text(encoding="utf-8-sig")
        for name, path in sql_files.items()
    }
    for name, df in tables.items():
        df.createOrReplaceTempView(name)

    def run_query(name: str) -> DataFrame:
        output_df = save_csv(spark.sql(queries[name]), output_dir, name)
        logger.info("saved %s: %d rows", name, output_df.count())
        return output_df

    return dict(zip(queries, run_concurrently(spark, run_query, queries), strict=True))


def run_sql_jobs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    sql_files: Mapping[str, str | Path] | None = None,
) -> DataFrame:
    """Run SQL files against the input tables, save each result, and return control totals.

    `sql_files` maps output names to custom SQL files, which may query any input table in
    `input_dir`. It defaults to the bundled SQL versions of the two metric tables, which analysts
    can use as templates. Both cover the same payments, so their totals must reconcile. Custom
    outputs report only row and column counts.
    """
    entities, table_names = {}, list(SCORING_INPUT_COLUMNS)
    if sql_files:
        table_names = [name for name in TABLES if has_table(spark, input_dir, name)]
    else:
        entities = {f"{entity.metrics_output}_sql": entity for entity in ENTITY_TYPES}
        sql_files = {
            key: BUNDLED_SQL_DIR / f"{entities[key].metrics_output}.sql"
            for key in entities
        }
    tables = read_tables(spark, input_dir, table_names)
    outputs = run_sql_files(
        spark, tables, sql_files, resolve_output_folder(spark, output_dir)
    )

    def compute_control_totals(name: str, output_df: DataFrame) -> DataFrame:
        tx_count_total = amount_total = F.lit(None)
        if name in entities:
            tx_count_total = total("tx_count")
            amount_total = exact_sum(entities[name].amount_column)
        return output_df.agg(
            F.lit(name).alias("output_name"),
            F.count("*").alias("row_count"),
            F.lit(len(output_df.columns)).cast("long").alias("column_count"),
            tx_count_total.cast("long").alias("tx_count_total"),
            amount_total.cast("double").alias("amount_total"),
        )

    return union_all(
        compute_control_totals(name, output_df) for name, output_df in outputs.items()
    )
