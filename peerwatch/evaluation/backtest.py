"""Back-tests that inject labelled scenarios into a copy of the transactions to check detection."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.evaluation.scenarios import (
    MERCHANT_SPIKE,
    SCENARIOS,
    USER_BURST,
    ScenarioInjector,
    Scenario,
    build_target_labels,
)
from peerwatch.operators.relational import filter_not_null, union_all
from peerwatch.plans.entities import ENTITY_KEY
from peerwatch.plans.ledger import Ledger, Parties
from peerwatch.plans.queue import rank_all_entities
from peerwatch.plans.review import Review
from peerwatch.review.cases import RECALL_K_VALUES, case_recall
from peerwatch.session import run_concurrently
from peerwatch.sources.inputs import read_table
from peerwatch.sources.outputs import save_parquet, save_short_csv
from peerwatch.sources.scratch import materialize, resolve_output_folder

# Output names differ from the input table names, so a back-test can never overwrite its inputs.
INJECTED_TRANSACTIONS_TABLE = "planted_transactions"
INJECTED_CASES_TABLE = "planted_cases"
INJECTED_RECALL_TABLE = "planted_case_recall"


def sample_targets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deterministically sample 6 merchants and 12 users and save them as back-test labels."""
    return save_parquet(
        build_target_labels(Parties.read(spark, input_dir)),
        output_dir,
        INJECTED_CASES_TABLE,
    )


def case_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rebuild the labels of previously injected cases from the `injected_scenario` column."""
    transactions = read_table(spark, input_dir, "card_transactions")
    scenario_col = F.col("injected_scenario")
    labels = union_all(
        transactions.where(scenario_col == scenario.name).select(
            *scenario.entity.identity(), scenario_col.alias("scenario")
        )
        for scenario in SCENARIOS
    )
    return filter_not_null(labels, "object_id").distinct()


def inject_merchant_spike(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the transactions plus three weeks of large, night-heavy payments at six merchants."""
    return _inject_scenario(
        Ledger.read(spark, input_dir), MERCHANT_SPIKE, "user_id", output_dir
    )


def inject_user_burst(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the transactions plus a four-day burst of payments by each of twelve users."""
    return _inject_scenario(
        Ledger.read(spark, input_dir), USER_BURST, "merchant_id", output_dir
    )


def planted_case_backtest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Inject both scenarios, rescore, and compare each target's score and rank before and after.

    Saves the combined transaction table, the labels and the recall metrics.
    """
    resolved_dir = resolve_output_folder(spark, output_dir)
    ledger = Ledger.read(spark, input_dir)
    labels = save_parquet(
        build_target_labels(ledger.parties), resolved_dir, INJECTED_CASES_TABLE
    )

    def inject_and_rank() -> DataFrame:
        injector = ScenarioInjector(ledger)
        combined = injector.planted_table(*map(injector.payments, SCENARIOS))
        injected_ledger = replace(
            ledger,
            transactions=save_parquet(
                combined, resolved_dir, INJECTED_TRANSACTIONS_TABLE
            ),
        )
        scores = Review.of(injected_ledger).score_tables()
        recall = case_recall(scores, labels)
        save_short_csv(
            recall, resolved_dir, INJECTED_RECALL_TABLE, ["object_type", "top_n"]
        )
        return rank_all_entities(scores)

    queue_builders = {"before": Review.of(ledger).queue, "after": inject_and_rank}

    def get_target_ranks(phase: str) -> DataFrame:
        renames = {"risk_score": f"score_{phase}", "rank": f"rank_{phase}"}
        targets = queue_builders[phase]().join(labels, ENTITY_KEY, "left_semi")
        return targets.select(*ENTITY_KEY, *renames).withColumnsRenamed(renames)

    before, after = run_concurrently(spark, get_target_ranks, queue_builders)
    found_at = F.coalesce(
        *[F.when(F.col("rank_after") <= k, k) for k in RECALL_K_VALUES]
    )
    comparison = labels.join(before, ENTITY_KEY, "left").join(after, ENTITY_KEY, "left")
    return comparison.withColumn("found_at", found_at.cast("long"))


def _inject_scenario(
    ledger: Ledger, scenario: Scenario, counterparty_col: str, output_dir: str | None
) -> DataFrame:
    injector = ScenarioInjector(ledger)
    payments = materialize(injector.payments(scenario), scenario.name)
    save_parquet(
        injector.planted_table(payments), output_dir, INJECTED_TRANSACTIONS_TABLE
    )
    return payments.select(
        scenario.entity.id_column,
        "seq",
        "injected_scenario",
        "tx_id",
        counterparty_col,
        "tx_timestamp",
        "amount",
        "status",
    )
