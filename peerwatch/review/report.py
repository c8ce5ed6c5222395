"""Analyst report: data quality, the top entities in each review queue, and chart data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.operators.quality import (
    profile_columns,
    count_occurrences_per_row,
    quality_summary,
)
from peerwatch.operators.relational import union_all
from peerwatch.plans.entities import ENTITY_TYPES, MERCHANT, EntityType
from peerwatch.plans.ledger import Ledger
from peerwatch.plans.queue import ScoreTables, get_queue_top_n
from peerwatch.plans.review import Review
from peerwatch.review.charts import (
    amount_distribution,
    top_merchants_with_labels,
    score_distribution,
    turnover_by_date,
)
from peerwatch.review.outputs import save_output
from peerwatch.session import run_concurrently
from peerwatch.sources.files import write_text
from peerwatch.sources.inputs import read_tables
from peerwatch.sources.schemas import RAW_TABLES
from peerwatch.sources.scratch import resolve_output_folder

REPORT_TOP_N = 5
REPORT_NAME = "summary_report.md"

# Report line templates and the placeholder for null attributes.
QUALITY_LINE_TEMPLATE = (
    "- `%s`: %d rows, %d columns, %d duplicate rows, %d missing values."
)
ENTITY_LINE_TEMPLATE = "- `%s` | score=%.1f | %s | reasons: %s."
MISSING_TEXT = "nan"

_SECTIONS = ("quality", *(f"{entity.name}s" for entity in ENTITY_TYPES))


def digest_lines(
    quality: DataFrame, scores: ScoreTables, length: int = REPORT_TOP_N
) -> DataFrame:
    """Build the report as (section, position, line) rows."""
    quality_lines_df = quality.select(
        F.lit("quality").alias("section"),
        F.array_position(F.lit(list(RAW_TABLES)), F.col("table")).alias("position"),
        F.format_string(QUALITY_LINE_TEMPLATE, *quality.columns).alias("line"),
    )
    entity_line_dfs = [
        get_queue_top_n(scores_df, entity, length).select(
            F.lit(f"{entity.name}s").alias("section"),
            F.col("rank").alias("position"),
            _format_entity_line(entity).alias("line"),
        )
        for entity, scores_df in scores.items()
    ]
    return union_all([quality_lines_df, *entity_line_dfs])


def get_chart_data_builders(
    transactions_df: DataFrame, scores: ScoreTables
) -> dict[str, Callable[[], DataFrame]]:
    """Map each chart's output name to a function that computes its data."""
    return {
        "amount_histogram": lambda: amount_distribution(transactions_df),
        "daily_turnover": lambda: turnover_by_date(transactions_df),
        "score_histogram": lambda: score_distribution(scores),
        "top_merchants_labelled": lambda: top_merchants_with_labels(scores[MERCHANT]),
    }


def write_report(digest_df: DataFrame, output_dir: str) -> None:
    """Overwrite the text report. Sections have a small, fixed size, so collecting is safe."""
    rows = sorted(
        digest_df.collect(),
        key=lambda row: (_SECTIONS.index(row.section), row.position),
    )
    text = "".join(f"{row.line}\n" for row in rows)
    write_text(digest_df.sparkSession, f"{output_dir}/{REPORT_NAME}", text)


def review_digest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the text report and the data for its four charts, and return the report lines."""
    resolved_dir = resolve_output_folder(spark, output_dir)
    tables = read_tables(spark, input_dir, RAW_TABLES)
    scores = Review.of(Ledger.of(tables)).score_tables()
    builders = {
        "review_digest": lambda: digest_lines(quality_summary(tables), scores),
        **get_chart_data_builders(tables["card_transactions"], scores),
    }
    digest_df, *_ = run_concurrently(
        spark, lambda name: save_output(builders[name](), resolved_dir, name), builders
    )
    write_report(digest_df, resolved_dir)
    return digest_df


def data_quality_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the row, column, duplicate row and missing value counts for each raw table."""
    summary_df = quality_summary(read_tables(spark, input_dir, RAW_TABLES))
    return save_output(summary_df, output_dir, "data_quality_summary")


def score_table_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a data quality summary of both score tables, as a check before analysts use them."""
    scores = Review.read(spark, input_dir).score_tables(peer_ranks=True)
    return quality_summary(
        {f"{entity.name}_scores": df for entity, df in scores.items()}
    )


def duplicate_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count duplicate rows in each raw table, grouped by number of occurrences.

    Many rows occurring twice suggest a redelivered file; a few rows occurring many times suggest
    a stuck retry loop.
    """
    return union_all(
        count_occurrences_per_row(df)
        .groupBy(F.col("_copies").alias("copies"))
        .agg(F.count("*").alias("distinct_rows"))
        .select(
            F.lit(name).alias("table_name"),
            "copies",
            "distinct_rows",
            (F.col("distinct_rows") * (F.col("copies") - 1)).alias("duplicate_rows"),
        )
        for name, df in read_tables(spark, input_dir, RAW_TABLES).items()
    )


def missing_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count missing values per column in each raw table."""
    return profile_columns(
        read_tables(spark, input_dir, RAW_TABLES), count_distinct=False
    )


def _format_entity_line(entity: EntityType) -> Column:
    attributes = [
        F.concat(F.lit(f"{key}="), F.coalesce(key, F.lit(MISSING_TEXT)))
        for key in entity.peer_keys
    ]
    return F.format_string(
        ENTITY_LINE_TEMPLATE,
        entity.id_column,
        "risk_score",
        F.concat_ws(" | ", *attributes),
        "risk_reasons",
    )
