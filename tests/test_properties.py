"""Properties that must hold on any data: bands and dimensions partition the rows, shares
add up to 100 within rounding, counts of subsets never exceed their set."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanlens.plans import cards, final_status, originations, performance, templates
from loanlens.sources.tables import table_path


@pytest.fixture(params=["sf_mid", "odd_dir"])
def root(request):
    return request.getfixturevalue(request.param)


def _rows(spark, root, table):
    return spark.read.parquet(table_path(root, table)).count()


def test_bands_partition_rows(spark, root):
    perf_rows = _rows(spark, root, "loan_performance")
    loan_rows = _rows(spark, root, "final_loan_status")
    for q, col in [(performance.portfolio_by_rate_band, "loan_count"),
                   (performance.portfolio_by_upb_bucket, "loan_count"),
                   (performance.loans_by_remaining_maturity, "loan_count"),
                   (performance.exposure_by_delinquency_bucket, "loan_count"),
                   (performance.exposure_by_ltv_band, "loan_count"),
                   (performance.exposure_by_age_bucket, "loan_count")]:
        assert q(spark, root).agg(F.sum(col)).first()[0] == perf_rows, q.name
    for q, col in [(final_status.remaining_term_kpis, "loan_count"),
                   (final_status.loan_age_band_kpis, "total_loans"),
                   (final_status.ltv_band_kpis, "total_loans"),
                   (final_status.dti_band_kpis, "total_loans"),
                   (final_status.ltv_dti_cost_ratio, "loan_count"),
                   (final_status.loan_status_counts, "total_loans")]:
        assert q(spark, root).agg(F.sum(col)).first()[0] == loan_rows, q.name


def test_dimensions_partition_rows(spark, root):
    orig_rows = _rows(spark, root, "loan_originations")
    mix = originations.origination_mix_counts(spark, root).groupBy("dimension").agg(F.sum("loan_count"))
    assert {r[1] for r in mix.collect()} == {orig_rows}
    t = templates.template_origination_measures(spark, root).where(F.col("measure") == "loan_count")
    assert {r[1] for r in t.groupBy("dimension").agg(F.sum("value")).collect()} == {float(orig_rows)}


def test_shares_add_up(spark, root):
    for q, col in [(cards.card_type_shares, "spend_share"), (cards.card_type_shares, "volume_share"),
                   (cards.channel_kpis, "volume_share"), (cards.segment_shares, "txn_share"),
                   (cards.status_distribution, "share"), (cards.gender_txn_share, "txn_share"),
                   (cards.network_kpis, "spend_share")]:
        df = q(spark, root)
        total, groups = df.agg(F.sum(col), F.count("*")).first()
        assert abs(total - 100.0) <= 0.005 * groups + 1e-9, (q.name, col, total)
    mix = final_status.state_property_type_mix(spark, root).groupBy("property_state").agg(
        F.sum("pct_within_state").alias("s"), F.count("*").alias("n"))
    assert mix.where(F.abs(F.col("s") - 100) > 0.005 * F.col("n") + 1e-9).count() == 0


def test_subsets_never_exceed_sets(spark, root):
    d = performance.delinquency_overview(spark, root).first()
    assert d["delinquent_loans"] <= _rows(spark, root, "loan_performance")
    flags = performance.distinct_loan_flags(spark, root).first()
    loans = spark.read.parquet(table_path(root, "loan_performance")).select("loan_sequence_number").distinct().count()
    assert all(v <= loans for v in flags)
    top = cards.top_cities_by_customers(spark, root).collect()
    assert all(0 <= r["customer_base"] <= 100 for r in top)
