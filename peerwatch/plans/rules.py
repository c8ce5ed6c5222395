"""The default scorecards: each rule's weight, range, flag threshold and reason text."""

from peerwatch.operators.scorecard import Rule, Scorecard

MERCHANT_SCORECARD = Scorecard(
    rules=(
        Rule(
            "turnover_peer_ratio",
            weight=0.35,
            baseline=1.0,
            span=3.0,
            flag="flag_high_turnover_vs_peer",
            threshold=3.0,
            phrase="turnover is much higher than category-city peers",
        ),
        Rule(
            "avg_ticket_peer_ratio",
            weight=0.20,
            baseline=1.0,
            span=2.0,
            flag="flag_high_avg_ticket_vs_peer",
            threshold=1.7,
            phrase="average ticket is unusually high",
        ),
        Rule(
            "tx_count_peer_ratio",
            weight=0.20,
            baseline=1.0,
            span=2.5,
            flag="flag_high_tx_count_vs_peer",
            threshold=2.2,
            phrase="transaction count is unusually high",
        ),
        Rule(
            "night_tx_share",
            weight=0.15,
            baseline=0.0,
            span=0.40,
            flag="flag_high_night_share",
            threshold=0.25,
            phrase="high share of night transactions",
        ),
        Rule(
            "declined_share",
            weight=0.10,
            baseline=0.0,
            span=0.10,
            flag="flag_high_declined_share",
            threshold=0.08,
            phrase="high declined transaction share",
        ),
    ),
    medium_from=40.0,
    high_from=65.0,
)

USER_SCORECARD = Scorecard(
    rules=(
        Rule(
            "total_amount_peer_ratio",
            weight=0.25,
            baseline=1.0,
            span=4.0,
            flag="flag_high_amount_vs_peer",
            threshold=3.0,
            phrase="total amount is much higher than segment-city peers",
        ),
        Rule(
            "tx_count_peer_ratio",
            weight=0.20,
            baseline=1.0,
            span=4.0,
            flag="flag_high_tx_count_vs_peer",
            threshold=3.0,
            phrase="transaction count is unusually high",
        ),
        Rule(
            "max_daily_tx_count",
            weight=0.20,
            baseline=0.0,
            span=30.0,
            flag="flag_burst_activity",
            threshold=25.0,
            phrase="burst-like daily activity",
        ),
        Rule(
            "night_tx_share",
            weight=0.15,
            baseline=0.0,
            span=0.45,
            flag="flag_high_night_share",
            threshold=0.30,
            phrase="high share of night transactions",
        ),
        Rule(
            "distinct_merchants",
            weight=0.10,
            baseline=0.0,
            span=35.0,
            flag="flag_many_merchants",
            threshold=25.0,
            phrase="transactions across many merchants",
        ),
        Rule(
            "declined_share",
            weight=0.10,
            baseline=0.0,
            span=0.20,
            flag="flag_high_declined_share",
            threshold=0.10,
            phrase="high declined transaction share",
        ),
    ),
    medium_from=40.0,
    high_from=70.0,
)
