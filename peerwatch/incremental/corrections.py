"""Merge late settlements, reversals, new payments and deletions into the transactions table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.operators.relational import latest_per_key
from peerwatch.plans.entities import ENTITY_KEY
from peerwatch.plans.ledger import SCORING_INPUT_COLUMNS, Ledger
from peerwatch.plans.review import Review
from peerwatch.session import run_concurrently
from peerwatch.sources.deliveries import IncrementalBatches
from peerwatch.sources.inputs import read_table
from peerwatch.sources.schemas import TABLES, validate_table_schema
from peerwatch.sources.scratch import materialize, resolve_output_folder
from peerwatch.sources.snapshots import KeyedTable

DELETE = "delete"
_COLUMNS = [*TABLES["card_transactions"], "correction_id"]


def _original_versions(transactions: DataFrame) -> DataFrame:
    df = validate_table_schema(transactions, "card_transactions").select(
        *TABLES["card_transactions"]
    )
    return df.distinct().withColumns(
        {"correction_id": F.lit(None).cast("long"), "is_deleted": F.lit(False)}
    )


def _corrected_versions(corrections: DataFrame) -> DataFrame:
    is_deleted = (F.col("change_type") == DELETE).alias("is_deleted")
    return validate_table_schema(corrections, "tx_corrections").select(
        *_COLUMNS, is_deleted
    )


def _get_latest_versions(current: DataFrame, corrections: DataFrame) -> DataFrame:
    """Keep the latest row per `tx_id` by `posted_at`, then `correction_id` (originals lose ties)."""
    versions = current.unionByName(_corrected_versions(corrections))
    return latest_per_key(versions, ["tx_id"], ["posted_at", "correction_id"])


def _drop_deleted(versions: DataFrame) -> DataFrame:
    return versions.where(~F.col("is_deleted")).select(*_COLUMNS)


def apply_corrections(transactions: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the deduplicated transactions with all corrections applied."""
    originals = _original_versions(transactions)
    corrected_ids = corrections.select("tx_id").distinct()
    updated = _get_latest_versions(
        originals.join(corrected_ids, "tx_id", "left_semi"), corrections
    )
    return _drop_deleted(
        originals.join(corrected_ids, "tx_id", "left_anti").unionByName(updated)
    )


class TransactionStore:
    """A persisted transaction table that accepts out-of-order corrections.

    A merge upserts only the affected transactions. Deleted transactions are kept as tombstones so
    that an older correction cannot restore them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, f"{folder}/corrected_transactions", ["tx_id"])

    def start(self, transactions: DataFrame) -> None:
        """Run the initial load if the table does not exist yet."""
        if not self._table.exists:
            self._table.upsert(_original_versions(transactions))

    def merge(self, corrections: DataFrame, batch: int) -> None:
        if not self._table.includes(batch):
            self._table.upsert(
                _get_latest_versions(
                    self._table.read(matching=corrections), corrections
                ),
                batch,
            )

    def read(self) -> DataFrame:
        return _drop_deleted(self._table.read())


def merge_tx_corrections(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Store the transactions, merge the correction feed in batches, and return the final table."""
    folder = resolve_output_folder(spark, output_dir)
    store = TransactionStore(spark, folder)
    source_columns = {"tx_corrections": list(TABLES["tx_corrections"])}
    batch_source = IncrementalBatches(
        spark,
        f"{folder}/corrected_transactions/deliveries",
        source_columns,
        "posted_at",
    )
    setup_tasks = [
        lambda: store.start(read_table(spark, input_dir, "card_transactions")),
        lambda: batch_source.take_evenly(input_dir, batches),
    ]
    _, batch_ids = run_concurrently(spark, lambda task: task(), setup_tasks)
    for batch_id in batch_ids:
        store.merge(batch_source.batch("tx_corrections", batch_id), batch_id)
    return store.read()


def correction_score_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the entities whose score changes after deduplication and corrections."""
    ledger = Ledger.read(spark, input_dir)
    corrected = apply_corrections(
        ledger.transactions, read_table(spark, input_dir, "tx_corrections")
    )

    def score_entities(scenario: str) -> DataFrame:
        scenario_ledger = ledger
        if scenario == "after":
            scoring_input = corrected.select(
                *SCORING_INPUT_COLUMNS["card_transactions"]
            )
            scenario_ledger = replace(
                ledger, transactions=materialize(scoring_input, "corrected")
            )
        score_struct = F.struct("risk_score", "risk_level", "rank").alias(scenario)
        return Review.of(scenario_ledger).queue().select(*ENTITY_KEY, score_struct)

    scenarios = ("before", "after")
    before, after = run_concurrently(spark, score_entities, scenarios)
    is_unchanged = F.col("before.risk_score").eqNullSafe(F.col("after.risk_score"))
    fields = {"score": "risk_score", "level": "risk_level", "rank": "rank"}
    return (
        before.join(after, ENTITY_KEY, "full")
        .where(~is_unchanged)
        .select(
            *ENTITY_KEY,
            *[
                F.col(scenario)[field].alias(f"{name}_{scenario}")
                for name, field in fields.items()
                for scenario in scenarios
            ],
        )
    )
