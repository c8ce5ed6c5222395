"""Tests of jobs against small hand-computed examples, covering both sides of each threshold."""

from datetime import date
from hashlib import md5

import pytest

from peerwatch.catalog import JOBS
from peerwatch.evaluation.audit import stratified_sample
from peerwatch.sources.schemas import PAYMENT_FIELDS
from tests.builders import (
    parse_timestamp,
    collect_by_key,
    make_df,
    merchant,
    payment,
    user,
    write_inputs,
)
from tests.compare import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, payments=(), **tables):
        defaults = {
            "card_users": [user("u1"), user("u2"), user("u3")],
            "merchants": [merchant()],
        }
        input_dir = write_inputs(
            tmp_path, card_transactions=payments, **(defaults | tables)
        )
        return JOBS[name](spark, input_dir)

    return run_job


def test_decline_run_requires_three_declines_and_ends_on_any_other_status(run):
    statuses = {"d": "declined", "a": "approved", "p": "pending"}
    payments = [
        payment(
            f"2026-03-{day:02d}",
            "u1",
            f"m{day % 2}",
            tx_id=f"t{day}",
            status=statuses[code],
        )
        for day, code in enumerate("ddadddaddddp", start=1)
    ]
    assert_same_rows(
        run("decline_runs", payments + payments[:1]).collect(),
        [
            (
                "t4",
                "u1",
                parse_timestamp("2026-03-04"),
                parse_timestamp("2026-03-06"),
                3,
                2,
                True,
            ),
            (
                "t8",
                "u1",
                parse_timestamp("2026-03-08"),
                parse_timestamp("2026-03-11"),
                4,
                2,
                False,
            ),
        ],
    )


def test_double_charges_are_chained_at_60_seconds_but_not_61(run):
    times = {"b": "12:00:00", "a": "12:00:00", "c": "12:01:00", "d": "12:02:01"}
    payments = [
        payment(f"2026-03-01 {time}", tx_id=tx_id) for tx_id, time in times.items()
    ]
    payments += [payments[-1], payment("2026-03-01 12:02:02", amount="10.01")]
    charges_df = run("double_charges", payments).select(
        "tx_id", "previous_tx_id", "original_tx_id"
    )
    assert sorted(charges_df.collect()) == [("b", "a", "a"), ("c", "b", "a")]


def test_city_change_requires_card_present_payments_within_one_hour(run):
    visits = [("a", "10:00:00", "m1"), ("b", "11:00:00", "m2"), ("c", "12:00:01", "m1")]
    payments = [
        payment(
            f"2026-03-01 {time}",
            merchant=merchant_id,
            tx_id=tx_id,
            channel="card_present",
        )
        for tx_id, time, merchant_id in visits
    ]
    payments.append(payment("2026-03-01 12:01", merchant="m2"))
    merchants = [merchant(), merchant("m2", city="alton")]
    changes_df = run("rapid_city_changes", payments, merchants=merchants)
    assert changes_df.collect() == [("b", "u1", "a", "Alton", "alton", 3600)]


def _run_on_turnovers(run, job_name, merchants):
    payments = [payment(merchant=name, amount=amount) for name, amount, _ in merchants]
    result_df = run(
        job_name,
        payments,
        merchants=[merchant(name, **attrs) for name, _, attrs in merchants],
    )
    return {
        name: row[2:] for name, row in collect_by_key(result_df, "merchant_id").items()
    }


def test_trimming_detects_masked_outlier_and_skips_groups_of_three(run):
    merchants = [
        (f"a{n}", amount, {}) for n, amount in enumerate([1000, 30, 10, 10, 10])
    ]
    merchants += [
        (f"b{n}", amount, {"city": "Brim"}) for n, amount in enumerate([1000, 10, 10])
    ]
    baselines = _run_on_turnovers(run, "trimmed_peer_baselines", merchants)
    assert [baselines[name] for name in ("a0", "a1", "a2", "b0")] == [
        (1, 10, 100),
        (2, 10, 3),
        (None, 10, 1),
        (None, 10, 100),
    ]


def test_peer_ratios_use_most_granular_level_with_at_least_four_members(run):
    merchants = [(f"s{amount}", amount, {}) for amount in (10, 20, 30, 100)]
    merchants += [
        ("large", 40, {"merchant_size": "large"}),
        ("away", 60, {"city": "Brim"}),
    ]
    merchants.append(("toy", 7, {"category": "toy"}))
    ratios = _run_on_turnovers(run, "multi_level_peer_ratios", merchants)
    assert ratios["s100"] == ("category_city_size", 3, 20, 20, 5, 5)
    assert ratios["large"] == ("category_city", 4, 40, 25, 1, 1.6)
    assert ratios["away"] == ("category", 5, 40, 30, 1.5, 2)
    assert ratios["toy"] == pytest.approx(("all", 6, 260 / 6, 35, 42 / 260, 0.2))


def _run_on_five_merchants(run, job_name, labelled_ids):
    """Run a job on merchants A-E, which score 25, 15, 15, 10 and 0.

    Each has its own category, so only the night (15) and decline (10) flags contribute.
    """
    night = "2026-03-01 03:00"
    day = "2026-03-01 12:00"
    payments = [
        payment(time, merchant=name, status="declined" if name in "AD" else "approved")
        for name, time in zip("ABCDE", [night, night, night, day, day])
    ]
    cases = [{"object_type": "merchant", "object_id": name} for name in labelled_ids]
    merchants = [merchant(name, category=name) for name in "ABCDE"]
    result_df = run(job_name, payments, merchants=merchants, injected_cases=cases)
    if "object_type" not in result_df.columns:
        return result_df
    return result_df.where("object_type = 'merchant'").drop("object_type")


def test_threshold_sweep_counts_unscored_labels_and_breaks_ties_by_higher_threshold(
    run,
):
    assert_same_rows(
        _run_on_five_merchants(run, "threshold_sweep", "AEEX").collect(),
        [
            (25.0, 1, 1, 1.0, 1 / 3, 2 / 4, True),
            (15.0, 3, 1, 1 / 3, 1 / 3, 2 / 6, False),
            (10.0, 4, 1, 1 / 4, 1 / 3, 2 / 7, False),
            (0.0, 5, 2, 2 / 5, 2 / 3, 4 / 8, False),
        ],
    )


def test_ranking_quality_gives_half_credit_for_ties(run):
    (row,) = _run_on_five_merchants(run, "ranking_quality", "ACCX").collect()
    assert tuple(row) == pytest.approx((5, 2, 5.5 / 6, (1 + 2 / 3) / 2, 1, 3))


def test_flag_effectiveness_counts_uniquely_detected_cases(run):
    flags = collect_by_key(
        _run_on_five_merchants(run, "flag_effectiveness", "ACCX"), "flag"
    )
    assert flags["flag_high_night_share"][1:] == pytest.approx(
        (3, 2, 1, 2 / 3, 1, 5 / 3)
    )
    assert flags["flag_high_declined_share"][1:] == pytest.approx(
        (2, 1, 0, 0.5, 0.5, 1.25)
    )
    assert flags["flag_high_turnover_vs_peer"][1:] == (0, 0, 0, None, 0, None)


def test_weight_search_selects_first_variant_on_tie(run):
    variants = collect_by_key(
        _run_on_five_merchants(run, "scorecard_weight_search", "AC"), "weights"
    )
    assert len(variants) == 70
    assert [
        variants[weights][1:] for weights in ("00013", "00022", "00040", "40000")
    ] == [
        (2, 2, 2.5, False),
        (1, 2, 2.0, True),
        (3, 2, 2.0, False),
        (0, 2, 2.0, False),
    ]


def test_calibration_pools_scores_with_decreasing_positive_rates(run):
    assert_same_rows(
        _run_on_five_merchants(run, "score_calibration", "AE").collect(),
        [(0.0, 1, 1, 0.25), (10.0, 1, 0, 0.25), (15.0, 2, 0, 0.25), (25.0, 1, 1, 1.0)],
    )


def test_stratified_sample_applies_per_stratum_rates_and_rounds_up(spark):
    strata = {"high": (3, 3), "medium": (11, 2), "low": (200, 2)}
    rows, expected = [], []
    for level, (size, n_sampled) in strata.items():
        ids = [f"{level}{i}" for i in range(size)]
        ids.sort(key=lambda name: md5(f"42:{name}".encode()).hexdigest())
        rows += [("user", name, level, 1.0) for name in reversed(ids)]
        expected += [
            ("user", name, level, 1.0, size, size / n_sampled)
            for name in ids[:n_sampled]
        ]
    schema = (
        "object_type string, object_id string, risk_level string, risk_score double"
    )
    assert_same_rows(
        stratified_sample(make_df(spark, schema, rows)).collect(), expected
    )


def _make_four_months_of_payments():
    return [
        payment("2025-12-31 23:59", amount="5"),
        payment("2026-01-01 05:59", "stranger", amount="20"),
        payment("2026-01-31 06:00", amount="99", status="declined"),
        payment("2026-03-01 12:00", amount="40"),
    ]


def test_monthly_trends_compare_only_with_previous_calendar_month(run):
    assert sorted(run("monthly_trends", _make_four_months_of_payments()).collect()) == [
        ("food", date(2025, 12, 1), 1, 5, 1, 1, 0, 0, None),
        ("food", date(2026, 1, 1), 2, 20, 1, 2, 0.5, 0.5, 4),
        ("food", date(2026, 3, 1), 1, 40, 1, 1, 0, 0, None),
    ]


def test_cohorts_include_inactive_merchants_and_exclude_months_before_registration(run):
    merchants = [
        merchant(name, registration_date=date(2026, 1, 20)) for name in ("m1", "idle")
    ]
    assert sorted(
        run(
            "merchant_cohorts", _make_four_months_of_payments(), merchants=merchants
        ).collect()
    ) == [
        (date(2026, 1, 1), 0, 2, 1, 0.5, 2, 20, 0.5),
        (date(2026, 1, 1), 2, 2, 1, 0.5, 1, 40, 0),
    ]


def test_dashboard_distinguishes_null_channel_from_rollup_total(run):
    payments = [payment(), payment(channel=None)]
    payments.append(payment(user="u2", channel=None, status="declined"))
    totals = collect_by_key(
        run("dashboard_totals", [*payments, payments[0]]), "grouped_by", "channel"
    )
    assert len(totals) == 8 + 8 * 2
    assert totals["all", None][5:] == (4, 30, 2, 0.25)
    assert totals["category,channel", None][1:] == (
        "food",
        None,
        None,
        None,
        2,
        10,
        2,
        0.5,
    )
    assert totals["channel,risk_level", "online"][4:] == ("low", 2, 20, 1, 0)


def test_rolling_users_window_spans_seven_days(run):
    visits = [(1, "u1"), (1, "u1"), (1, "u2"), (7, "u3"), (8, "u2")]
    daily_df = run(
        "merchant_rolling_users",
        [payment(f"2026-03-0{day}", user_id) for day, user_id in visits],
    )
    assert [row[2:] for row in sorted(daily_df.collect())] == [
        (2, 2, 2),
        (1, 1, 3),
        (1, 0, 2),
    ]


def test_csv_file_audit_accounts_for_every_line(run):
    # These lines are deliberately malformed for the test.
    raw_lines = [
        ",".join(PAYMENT_FIELDS),
        "t1,u,m,NA,,,,,",
        "",
        "t1,u,m,2026-02-30 10:00:00,1.5,,,,",
        ",u,m,2026-02-28 10:00:00,1.505,,,,",
        "too,few",
    ]
    line_records = [
        {
            "line_id": line_no,
            "file_name": "f.csv",
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(raw_lines, start=1)
    ]
    assert run("csv_file_audit", tx_csv_lines=line_records).collect() == [
        ("f.csv", 6, 1, 1, 1, 3, 1, 1, 1, 1, 4)
    ]
