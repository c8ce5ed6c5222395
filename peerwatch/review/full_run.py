"""Resumable end-to-end review pipeline, from raw tables to the injected case check."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.functions.numbers import exact_sum
from peerwatch.ingest.loading import QUARANTINE, StagedTableLoad
from peerwatch.operators.quality import quality_summary
from peerwatch.operators.relational import union_all
from peerwatch.plans.entities import ENTITY_TYPES, EntityType
from peerwatch.plans.ledger import Ledger
from peerwatch.plans.queue import ScoreTables, get_queue_top_n
from peerwatch.plans.review import Review
from peerwatch.review.cases import case_ranks, case_recall
from peerwatch.review.outputs import OUTPUTS, save_output
from peerwatch.review.report import (
    REPORT_NAME,
    get_chart_data_builders,
    digest_lines,
    write_report,
)
from peerwatch.session import run_concurrently
from peerwatch.sources.files import Journal, exists, fingerprint_files
from peerwatch.sources.inputs import read_tables, resolve_table_path
from peerwatch.sources.outputs import read_saved_output
from peerwatch.sources.schemas import RAW_TABLES, Columns, validate_table_schema
from peerwatch.sources.scratch import resolve_output_folder

logger = logging.getLogger(__name__)

OutputBuilders = Mapping[str, Callable[[], DataFrame]]
"""A stage's builders by output name. Outputs are independent, and built and saved concurrently."""


class ReviewPipeline:
    """Runs the review stages in order. Each reads only the inputs and upstream stage outputs.

    A journal in the output directory records the stages completed for the current input files.
    A restart skips those stages and runs the rest; changed inputs trigger a full rerun.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        file_format: str = "parquet",
    ):
        self._spark = spark
        self._file_format = file_format
        self._output_dir = output_dir
        self._paths = {
            name: resolve_table_path(spark, input_dir, name) for name in RAW_TABLES
        }
        self.tables = read_tables(spark, input_dir, RAW_TABLES)
        for name, df in self.tables.items():
            validate_table_schema(df, name)

    def run(self) -> list[str]:
        """Bring all outputs up to date and return the names of the stages that were executed."""
        stages = {
            "load": self._load,
            "metrics": lambda: self._save(self._metrics()),
            "scores": lambda: self._save(self._scores()),
            "report": lambda: self._save(self._report()),
            "case check": lambda: self._save(self._case_check()),
        }
        journal = Journal(self._spark, f"{self._output_dir}/_journal")
        run_key = [
            fingerprint_files(self._spark, list(self._paths.values())),
            self._file_format,
        ]
        checkpoint = (
            journal.latest.get("stages", {})
            if journal.latest.get("inputs") == run_key
            else {}
        )
        completed_stages, executed_stages = {}, []
        for stage, run_stage in stages.items():
            if (
                not executed_stages
                and stage in checkpoint
                and self._reopen(checkpoint[stage])
            ):
                completed_stages[stage] = checkpoint[stage]
                continue
            if not executed_stages and journal.latest:
                # Invalidate this stage and all downstream stages before overwriting their outputs.
                journal.record({"inputs": run_key, "stages": completed_stages})
            logger.info("running stage: %s", stage)
            outputs = run_stage()
            self.tables.update(outputs)
            completed_stages[stage] = {
                name: dict(df.dtypes) for name, df in outputs.items()
            }
            journal.record({"inputs": run_key, "stages": completed_stages})
            executed_stages.append(stage)
        return executed_stages

    def control_totals(self) -> DataFrame:
        """Return the row count and control total of every saved output."""
        return union_all(
            self.tables[name].agg(
                F.lit(name).alias("output_name"),
                F.count("*").alias("row_count"),
                exact_sum(spec.control_column).alias("control_total"),
            )
            for name, spec in OUTPUTS.items()
        )

    def _load(self) -> dict[str, DataFrame]:
        """Load CSV inputs into typed tables and record invalid values in `rejected_values`.

        Parquet inputs are read in place.
        """
        csv_paths = {
            name: path for name, path in self._paths.items() if path.endswith(".csv")
        }
        staged_load = StagedTableLoad(self._spark, self._output_dir)
        if csv_paths:
            staged_load.write_declared(csv_paths)
        return staged_load.publish()

    def _metrics(self) -> OutputBuilders:
        review = Review.of(Ledger.of(self.tables))
        review.activity.share_work()
        raw_tables = {name: self.tables[name] for name in RAW_TABLES}
        return {
            **{
                entity.metrics_output: partial(review.metrics, entity)
                for entity in ENTITY_TYPES
            },
            "data_quality_summary": partial(quality_summary, raw_tables),
        }

    def _scores(self) -> OutputBuilders:
        def build_scores(entity: EntityType) -> DataFrame:
            return entity.scorecard.apply(self.tables[entity.metrics_output])

        def build_queue(entity: EntityType) -> DataFrame:
            return get_queue_top_n(build_scores(entity), entity)

        return {
            **{
                entity.scores_output: partial(build_scores, entity)
                for entity in ENTITY_TYPES
            },
            **{
                entity.queue_output: partial(build_queue, entity)
                for entity in ENTITY_TYPES
            },
        }

    def _report(self) -> OutputBuilders:
        scores = self._score_tables()
        return {
            **get_chart_data_builders(self.tables["card_transactions"], scores),
            "review_digest": partial(
                digest_lines, self.tables["data_quality_summary"], scores
            ),
        }

    def _case_check(self) -> OutputBuilders:
        scores = self._score_tables()
        cases_df = self.tables["injected_cases"]
        return {
            "injected_case_ranks": partial(case_ranks, scores, cases_df),
            "injected_case_recall": partial(case_recall, scores, cases_df),
        }

    def _score_tables(self) -> ScoreTables:
        return {entity: self.tables[entity.scores_output] for entity in ENTITY_TYPES}

    def _save(self, builders: OutputBuilders) -> dict[str, DataFrame]:
        """Build and save a stage's outputs concurrently, and return the saved DataFrames."""

        def save(name: str) -> DataFrame:
            return save_output(
                builders[name](), self._output_dir, name, self._format_of(name)
            )

        outputs = dict(
            zip(builders, run_concurrently(self._spark, save, builders), strict=True)
        )
        if "review_digest" in outputs:
            write_report(outputs["review_digest"], self._output_dir)
        return outputs

    def _reopen(self, schemas: Mapping[str, Columns]) -> bool:
        """Reload a completed stage's outputs. Return False if any of them is missing."""
        paths = {
            name: f"{self._output_dir}/{name}.{self._format_of(name)}"
            for name in schemas
        }
        required_paths = [f"{path}/_SUCCESS" for path in paths.values()]
        if "review_digest" in schemas:
            required_paths.append(f"{self._output_dir}/{REPORT_NAME}")
        if not all(exists(self._spark, path) for path in required_paths):
            return False
        for name, path in paths.items():
            self.tables[name] = read_saved_output(self._spark, path, schemas[name])
        return True

    def _format_of(self, name: str) -> str:
        return "parquet" if name in (*RAW_TABLES, QUARANTINE) else self._file_format


def full_review_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Run or resume the review pipeline and return control totals for its fourteen outputs."""
    pipeline = ReviewPipeline(
        spark, input_dir, resolve_output_folder(spark, output_dir), file_format
    )
    pipeline.run()
    return pipeline.control_totals()
