"""Synthetic risk scenarios that can be injected into a copy of the real transactions.

Every pseudo-random value is a hash of the seed and the row's target and sequence number, so the
generated data is deterministic across runs and task retries.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerwatch.functions.lots import DEFAULT_SEED, hash_randint, sampling_hash
from peerwatch.functions.payments import APPROVED, DECLINED, NIGHT_HOURS
from peerwatch.operators.relational import top_n, union_all
from peerwatch.plans.entities import MERCHANT, USER, EntityType
from peerwatch.plans.ledger import Ledger, Parties
from peerwatch.sources.schemas import TABLES

_SECONDS_PER_HOUR = 3600
_CHANNELS = ["card_present", "online", "mobile"]
_FACTOR_STEPS = 10_000


@dataclass(frozen=True)
class Scenario:
    """Specification of the payments injected for each of `targets` entities.

    Payments fall on `dates` consecutive dates, starting a number of days before the latest date
    drawn from the `start_days_ago` range. Each amount is the merchant's base amount multiplied by
    a factor from the `amount_factor` range.
    """

    name: str
    entity: EntityType
    targets: int
    payments: int
    start_days_ago: tuple[int, int]
    dates: int
    amount_factor: tuple[float, float]
    night_share: float
    declined_share: float


MERCHANT_SPIKE = Scenario(
    name="merchant_spike",
    entity=MERCHANT,
    targets=6,
    payments=260,
    start_days_ago=(20, 20),
    dates=21,
    amount_factor=(2.2, 4.2),
    night_share=0.42,
    declined_share=0.04,
)
USER_BURST = Scenario(
    name="user_burst",
    entity=USER,
    targets=12,
    payments=85,
    start_days_ago=(5, 27),
    dates=4,
    amount_factor=(0.6, 1.9),
    night_share=0.35,
    declined_share=0.12,
)
SCENARIOS = (MERCHANT_SPIKE, USER_BURST)


def sample_entities(
    parties: Parties, entity: EntityType, sample_size: int, seed: int | str
) -> DataFrame:
    """Return the `sample_size` known entities with the lowest hashes, numbered in `draw_no`."""
    if entity.name == MERCHANT.name:
        candidates = parties.merchants.select("merchant_id", "base_amount")
    else:
        candidates = parties.users.select("user_id")
    hashed = candidates.withColumn("lot", sampling_hash(entity.id_column, seed))
    return top_n(hashed, ["lot", entity.id_column], sample_size, "draw_no").drop("lot")


def build_target_labels(
    parties: Parties,
    scenarios: tuple[Scenario, ...] = SCENARIOS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the scenarios' targets as a label table: object_type, object_id and scenario."""
    return union_all(
        sample_entities(parties, scenario.entity, scenario.targets, seed).select(
            *scenario.entity.identity(), F.lit(scenario.name).alias("scenario")
        )
        for scenario in scenarios
    )


@dataclass(frozen=True)
class ScenarioInjector:
    """Generates synthetic scenario payments consistent with a given ledger."""

    ledger: Ledger
    seed: int = DEFAULT_SEED

    def payments(self, scenario: Scenario) -> DataFrame:
        """Generate the scenario's transactions, numbered per target in `seq`."""
        targets = sample_entities(
            self.ledger.parties, scenario.entity, scenario.targets, self.seed
        )
        seq_numbers = F.explode(
            F.sequence(F.lit(1), F.lit(scenario.payments).cast("long"))
        )
        base_rows = targets.withColumnRenamed("draw_no", "target_no").withColumn(
            "seq", seq_numbers
        )
        flags = {
            "at_night": self._is_among(scenario, "night", scenario.night_share),
            "declined": self._is_among(scenario, "declined", scenario.declined_share),
        }
        enriched = self._with_counterparties(base_rows.withColumns(flags), scenario)
        tx_columns = {
            "tx_id": F.concat_ws(
                "-", F.lit(f"{self._last_id}-{scenario.name}"), "target_no", "seq"
            ),
            "tx_timestamp": self._time(scenario),
            "amount": self._amount(scenario),
            "channel": F.get(
                F.lit(_CHANNELS), self._draw(scenario, "channel", len(_CHANNELS))
            ),
            "status": F.when(F.col("declined"), DECLINED).otherwise(APPROVED),
            "device_id": F.lit(None).cast("string"),
            "injected_scenario": F.lit(scenario.name),
        }
        injected = enriched.withColumns(tx_columns).withColumn(
            "posted_at", F.col("tx_timestamp")
        )
        return injected.select(*TABLES["card_transactions"], "seq")

    def planted_table(self, *payments: DataFrame) -> DataFrame:
        """Union the ledger's unchanged transactions with the injected payments."""
        original = self.ledger.transactions.drop("tx_date")
        injected = union_all(payments)
        common_columns = [name for name in injected.columns if name in original.columns]
        return original.unionByName(
            injected.select(*common_columns), allowMissingColumns=True
        )

    @cached_property
    def _last_id(self) -> str:
        """The maximum existing `tx_id`. Ids that append to it sort later, so cannot collide."""
        return self.ledger.transactions.agg(F.max("tx_id")).first()[0] or ""

    def _draw(self, scenario: Scenario, salt: str, upper_bound: Column | int) -> Column:
        return hash_randint(
            f"{self.seed}:{salt}", upper_bound, scenario.entity.id_column, "seq"
        )

    def _is_among(self, scenario: Scenario, salt: str, fraction: float) -> Column:
        """Flag an exact fraction of each target's payments, so variance cannot weaken a case."""
        random_order = [self._draw(scenario, salt, 2**30), "seq"]
        row_number = F.row_number().over(
            Window.partitionBy("target_no").orderBy(*random_order)
        )
        return row_number <= round(fraction * scenario.payments)

    def _with_counterparties(
        self, base_rows: DataFrame, scenario: Scenario
    ) -> DataFrame:
        """Assign a sample of known counterparties round-robin, reusing them if too few exist."""
        counterparty_type = USER if scenario.entity.name == MERCHANT.name else MERCHANT
        sample_size = scenario.targets * scenario.payments
        pool = sample_entities(
            self.ledger.parties,
            counterparty_type,
            sample_size,
            f"{self.seed}:{scenario.name}",
        )
        row_index = (F.col("target_no") - 1) * scenario.payments + F.col("seq") - 1
        draw_no = F.try_mod(row_index, pool.agg(F.count("*")).scalar()) + 1
        return base_rows.withColumn("draw_no", draw_no).join(pool, "draw_no")

    def _time(self, scenario: Scenario) -> Column:
        min_days, max_days = scenario.start_days_ago
        start_days_ago = min_days + hash_randint(
            f"{self.seed}:start", max_days - min_days + 1, scenario.entity.id_column
        )
        days_ago = start_days_ago - self._draw(scenario, "date", scenario.dates)
        tx_date = F.date_sub(F.lit(self.ledger.latest_date).cast("date"), days_ago)
        night_seconds = NIGHT_HOURS * _SECONDS_PER_HOUR
        second_of_day = F.when(
            F.col("at_night"), self._draw(scenario, "second", night_seconds)
        ).otherwise(
            night_seconds
            + self._draw(scenario, "second", 24 * _SECONDS_PER_HOUR - night_seconds)
        )
        return tx_date.cast("timestamp_ntz") + F.make_dt_interval(secs=second_of_day)

    def _amount(self, scenario: Scenario) -> Column:
        low, high = (round(bound * _FACTOR_STEPS) for bound in scenario.amount_factor)
        scaled_factor = low + self._draw(scenario, "amount", high - low + 1)
        amount = (
            F.col("base_amount").cast("decimal(12,2)") * scaled_factor / _FACTOR_STEPS
        )
        return amount.cast("decimal(18,2)")
