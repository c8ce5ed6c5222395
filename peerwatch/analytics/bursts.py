"""Short-term activity spikes that totals over the full analysis window would hide.

All window functions here run over daily rows, so each partition has at most about 100 rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerwatch.functions.numbers import as_double, ratio, total
from peerwatch.functions.payments import tx_date
from peerwatch.operators.relational import filter_not_null, with_group_aggregates
from peerwatch.plans.ledger import WINDOW_DAYS, Ledger, Parties
from peerwatch.plans.profiles import to_activity, aggregate_activity
from peerwatch.sources.scratch import materialize

RECENT_DAYS = 21
BURST_DAYS = 4
ROLLING_DAYS = 7


def compare_recent_to_baseline(
    ledger: Ledger, recent_days: int = RECENT_DAYS
) -> DataFrame:
    """Compare each merchant's recent days with the rest of the window, alongside category lift."""
    is_recent = ledger.is_recent(F.col("tx_date"), recent_days)
    periods = {"recent": is_recent, "earlier": ~is_recent}

    def sum_for_period(period: str, measure: str) -> Column:
        return total(F.when(periods[period], F.col(measure)))

    def compute_lift(recent: Column, earlier: Column) -> Column:
        daily_avg_ratio = ratio(
            recent * (WINDOW_DAYS - recent_days), earlier * recent_days
        )
        return F.when(earlier > 0, daily_avg_ratio)

    enriched = ledger.parties.enrich(to_activity(ledger.window()))
    merchant_totals = enriched.groupBy("merchant_id", "category").agg(
        *[
            sum_for_period(period, "tx_count").alias(f"{period}_tx")
            for period in periods
        ],
        *[
            sum_for_period(period, "approved_amount").alias(period)
            for period in periods
        ],
        *[
            sum_for_period(period, "night_count").alias(f"{period}_night")
            for period in periods
        ],
    )
    recent = F.col("recent")
    earlier = F.col("earlier")
    with_category_totals = with_group_aggregates(
        materialize(merchant_totals, "periods"),
        ["category"],
        all_recent=F.sum(recent),
        all_earlier=F.sum(earlier),
    )
    return with_category_totals.select(
        "merchant_id",
        *[f"{period}_tx" for period in periods],
        *[as_double(period).alias(f"{period}_turnover") for period in periods],
        *[
            ratio(f"{name}_night", f"{name}_tx").alias(f"{name}_night_share")
            for name in periods
        ],
        compute_lift(recent, earlier).alias("turnover_lift"),
        compute_lift(
            F.col("all_recent") - recent, F.col("all_earlier") - earlier
        ).alias("category_lift"),
    )


def find_peak_windows(
    transactions: DataFrame, parties: Parties, window_days: int = BURST_DAYS
) -> DataFrame:
    """Find each user's `window_days`-day window with the most payments, the earliest on ties."""
    dated_activity = to_activity(filter_not_null(transactions, "tx_timestamp"))
    daily = aggregate_activity(dated_activity, ["user_id", "merchant_id", "tx_date"])
    activity = materialize(
        parties.enrich(daily).select(*daily.columns, "category"), "activity"
    )

    epoch_day = F.unix_date("tx_date")
    forward_window = (
        Window.partitionBy("user_id")
        .orderBy(epoch_day)
        .rangeBetween(0, window_days - 1)
    )
    peak_windows = (
        aggregate_activity(activity, ["user_id", "tx_date"], ["tx_count"])
        .withColumn("stretch_count", F.sum("tx_count").over(forward_window))
        .groupBy("user_id")
        .agg(
            F.max_by("tx_date", F.struct("stretch_count", -epoch_day)).alias(
                "burst_start"
            ),
            F.sum("tx_count").alias("all_count"),
        )
    )

    window_dates = F.explode(
        F.sequence("burst_start", F.date_add("burst_start", window_days - 1))
    )
    burst_days = peak_windows.withColumn("tx_date", window_dates)
    burst_activity = activity.join(burst_days, ["user_id", "tx_date"])
    burst_keys = ["user_id", "burst_start", "all_count"]
    per_merchant = aggregate_activity(
        burst_activity, [*burst_keys, "merchant_id", "category"]
    )
    burst_stats = per_merchant.groupBy(*burst_keys).agg(
        F.sum("tx_count").alias("burst_tx_count"),
        as_double(F.sum("approved_amount")).alias("burst_amount"),
        F.count("*").alias("burst_merchants"),
        F.count_distinct("category").alias("burst_categories"),
        ratio(F.sum("tx_count"), "all_count").alias("burst_share"),
        ratio(F.sum("night_count"), F.sum("tx_count")).alias("burst_night_share"),
        ratio(F.sum("declined_count"), F.sum("tx_count")).alias("burst_declined_share"),
    )
    return burst_stats.drop("all_count")


def count_rolling_users(ledger: Ledger, window_days: int = ROLLING_DAYS) -> DataFrame:
    """Compute exact daily, first-time and rolling distinct user counts per merchant and active date.

    Each visit opens an interval that ends at the user's next visit or after `window_days` days,
    whichever comes first. A user's intervals never overlap, so a running sum of starts minus ends
    gives the distinct count.
    """
    visits = ledger.window().select("merchant_id", "user_id", tx_date()).distinct()
    visit_window = Window.partitionBy("merchant_id", "user_id").orderBy("tx_date")
    intervals = visits.withColumns(
        {
            "is_new": F.lag("tx_date").over(visit_window).isNull(),
            "until": F.least(
                F.lead("tx_date").over(visit_window), F.date_add("tx_date", window_days)
            ),
        }
    )
    events = ledger.parties.enrich(intervals).unpivot(
        ["merchant_id", "is_new"], ["tx_date", "until"], "edge", "day"
    )
    is_start = F.col("edge") == "tx_date"
    daily_counts = events.groupBy("merchant_id", F.col("day").alias("tx_date")).agg(
        F.count_if(is_start).alias("daily_users"),
        F.count_if(is_start & F.col("is_new")).alias("new_users"),
        F.count_if(~is_start).alias("lapsed"),
    )
    active_users = F.sum(F.col("daily_users") - F.col("lapsed")).over(
        Window.partitionBy("merchant_id").orderBy("tx_date")
    )
    rolling_counts = daily_counts.withColumn(
        f"users_{window_days}d", active_users
    ).drop("lapsed")
    return rolling_counts.where(F.col("daily_users") > 0)


def merchant_spike_vs_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each merchant's last three weeks with its own history and its category's trend."""
    return compare_recent_to_baseline(Ledger.read(spark, input_dir))


def user_burst_windows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each user's busiest four-day window, to detect bursts that daily counts miss."""
    ledger = Ledger.read(spark, input_dir)
    bursts = find_peak_windows(ledger.window(), ledger.parties)
    return bursts.drop("burst_night_share", "burst_declined_share")


def merchant_rolling_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each merchant's new and rolling seven-day distinct users, to detect traffic spikes."""
    return count_rolling_users(Ledger.read(spark, input_dir))
