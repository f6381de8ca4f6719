"""Every job with a SQL statement of the same result agrees with DuckDB."""

import pytest

from chainscope.sqlcheck import compare
from chainscope.plans import activity, coins, features, flows, handover, markets, modelling, quality, raw, wallets

CHECKED = [
    (activity, "monthly_transactions"), (activity, "transaction_dates"),
    (activity, "transactions_in_period"), (activity, "period_filter_rejects"),
    (activity, "monthly_volume"), (activity, "monthly_trend"), (activity, "monthly_counts_text"),
    (activity, "hourly_activity_profile"),
    (flows, "outputs_to_address"), (flows, "funding_inputs"), (flows, "resolved_funding_inputs"),
    (flows, "donor_totals"), (flows, "top_donors"), (flows, "top_donors_dedup"),
    (flows, "top_receivers"), (flows, "labelled_top_donors"),
    (flows, "top_donors_per_labelled_address"), (flows, "funding_trace_hops"),
    (flows, "address_balances"), (flows, "unspent_outputs"), (flows, "dangling_inputs"),
    (flows, "donations_received_daily"), (flows, "donations_in_gbp"), (flows, "donor_totals_gbp"),
    (features, "daily_transaction_count"), (features, "daily_volume"),
    (features, "daily_block_stats"), (features, "dated_outputs"), (features, "daily_features"),
    (features, "training_table"), (features, "feature_gaps"), (features, "daily_features_upsert"),
    (quality, "duplicate_rows_report"), (quality, "stale_blocks"),
    (quality, "wallet_label_conflicts"), (quality, "orphan_outputs"),
    (quality, "tx_count_mismatches"), (quality, "category_monthly_flows"),
    (markets, "price_volatility"), (markets, "regression_metrics"),
    (modelling, "train_test_split"), (modelling, "model_features"),
    (modelling, "single_feature_elastic_net"),
    (raw, "ledger_line_validation"), (raw, "drop_header_lines"), (raw, "field_count_check"),
    (raw, "parse_transaction_lines"), (raw, "parse_vout_lines"), (raw, "parse_vin_lines"),
    (raw, "parse_block_lines"), (raw, "parse_price_lines"),
    (raw, "monthly_transactions_from_lines"), (raw, "top_donors_from_lines"),
    (raw, "daily_features_from_lines"), (raw, "dated_outputs_from_lines"),
    (coins, "coin_days_destroyed"), (coins, "coinbase_rewards"),
    (wallets, "address_reuse"), (wallets, "donation_spending"),
    (handover, "feature_tuple_text_roundtrip"), (handover, "training_csv_roundtrip"),
]


@pytest.mark.parametrize("module,name", CHECKED, ids=[n for _, n in CHECKED])
def test_matches_sql(spark, sf01, module, name):
    df = getattr(module, name)(spark, sf01)
    assert compare(df, sf01, getattr(module, name.upper() + "_SQL")) == []


EXACT = [(features, "daily_block_stats"), (features, "daily_features"), (features, "training_table"),
         (raw, "daily_features_from_lines"), (flows, "donor_totals_gbp")]


@pytest.mark.parametrize("module,name", EXACT, ids=[n for _, n in EXACT])
def test_float_sums_are_bit_exact(spark, sf01, module, name):
    """Sums of doubles are order-independent, so they match to the last bit."""
    df = getattr(module, name)(spark, sf01)
    assert compare(df, sf01, getattr(module, name.upper() + "_SQL"), digits=17) == []


@pytest.mark.parametrize("module,name", CHECKED, ids=[n for _, n in CHECKED])
def test_matches_sql_on_odd_rows(spark, odd_dir, module, name):
    """The copy of the tables with nulls, repeated rows and repeated keys."""
    df = getattr(module, name)(spark, odd_dir)
    assert compare(df, odd_dir, getattr(module, name.upper() + "_SQL")) == []


TIME_ZONE_SENSITIVE = [(features, "daily_features"), (activity, "transaction_dates"),
                       (activity, "monthly_transactions"), (modelling, "train_test_split"),
                       (flows, "donations_in_gbp"), (activity, "hourly_activity_profile")]


@pytest.mark.parametrize("module,name", TIME_ZONE_SENSITIVE, ids=[n for _, n in TIME_ZONE_SENSITIVE])
def test_results_ignore_session_time_zone(spark, sf01, module, name):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = getattr(module, name)(spark, sf01)
        assert compare(df, sf01, getattr(module, name.upper() + "_SQL")) == []
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
