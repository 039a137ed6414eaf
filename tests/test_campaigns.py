"""Tests for campaign readouts and targeting against control groups. All campaigns are synthetic."""

import statistics
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import roc_auc, make_df, format_rows, collect_rows, run_sql
from tillscope.models.targeting import win_back_targeting
from tillscope.operators.campaigns import win_back_readout
from tillscope.plans import predictions, reports
from tillscope.sources.schemas import CAMPAIGN_CONTACTS, CAMPAIGN_MEMBERS, ORDERS
from tillscope.sources.warehouse import Warehouse

START_DATE = date(2026, 4, 1)


def test_readout_matches_manual_calculation(spark):
    members = [(n, "Gift", START_DATE, n > 3) for n in range(1, 6)] + [
        (6, "Gift", None, True)
    ]
    day_offsets = {1: [0, 1, 90], 2: [91], 3: [30], 4: [5], 6: [5]}
    orders = [
        (0, n, START_DATE + timedelta(offset), "100.00")
        for n in day_offsets
        for offset in day_offsets[n]
    ]
    contacts = [
        (1, 1, START_DATE, "4.00"),
        (2, 1, START_DATE, "5.00"),
        (3, 2, "2026-07-01", "9.00"),
    ]
    readout_df = win_back_readout(
        make_df(spark, CAMPAIGN_MEMBERS, members),
        make_df(spark, CAMPAIGN_CONTACTS, contacts),
        make_df(spark, ORDERS.schema, orders),
    )
    assert format_rows(readout_df.select(readout_df.columns[:9])) == [
        "Gift 3 1 66.67 100.00 2 0 50.00 50.00"
    ]
    variance = (
        statistics.variance([200, 0, 100]) / 3 + statistics.variance([100, 0]) / 2
    )
    assert readout_df.first()[9:] == pytest.approx((50, variance**0.5, 47))


@pytest.fixture(scope="module")
def planted(spark):
    """Simulate campaigns with known uplift in the probability of a 100.00 order: Call 0.3, Letter 0."""
    rng = np.random.default_rng(3)
    members = []
    followups = []
    for customer_id in range(12_000):
        is_call, is_control = (rng.random(2) < 0.5).tolist()
        members.append(
            (customer_id, "Call" if is_call else "Letter", START_DATE, is_control)
        )
        if rng.random() < 0.2 + 0.3 * (is_call and not is_control):
            followups.append(
                (customer_id, customer_id, START_DATE + timedelta(9), "100.00")
            )
    return make_df(spark, CAMPAIGN_MEMBERS, members), make_df(
        spark, ORDERS.schema, followups
    )


def test_readout_recovers_known_treatment_effect(spark, planted):
    readout_df = win_back_readout(
        planted[0], make_df(spark, CAMPAIGN_CONTACTS, []), planted[1]
    )
    for row in readout_df.collect():
        expected_gain = 30 if row.campaign == "Call" else 0
        assert abs(row.gain_per_customer - expected_gain) < 3 * row.standard_error < 4


def test_targeting_recovers_known_uplift_without_label_leakage(spark, planted):
    members_df, followups_df = planted
    history_df = make_df(spark, ORDERS.schema, [])
    scores_df = win_back_targeting(members_df, followups_df, history_df).scores
    uplifts = dict(collect_rows(scores_df.groupBy("campaign").avg("uplift")))
    assert uplifts == pytest.approx({"Call": 0.3, "Letter": 0}, abs=0.04)

    before = scores_df.where("came_back").orderBy("customer_id").first()
    is_selected = col("customer_id") == before.customer_id
    flipped_df = members_df.withColumn("is_control", col("is_control") != is_selected)
    after = win_back_targeting(
        flipped_df, followups_df.where(~is_selected), history_df
    ).scores.where(is_selected)
    assert after.first()[2:] == pytest.approx(
        (not before.is_control, False, *before[4:]), abs=1e-9
    )


def test_targeting_is_calibrated_and_ranks_as_well_as_recency(
    spark, medium_shop, tmp_path
):
    scores_pdf = predictions.win_back_targeting(
        spark, medium_shop, str(tmp_path)
    ).toPandas()
    ground_truth_sql = """SELECT customer_id,
        coalesce((SELECT epoch(max(order_date)) FROM shop_orders WHERE customer_id = m.customer_id),
            0) AS latest,
        EXISTS (FROM followup_orders WHERE customer_id = m.customer_id
            AND order_date - assigned_on BETWEEN 1 AND 90) AS returned
        FROM campaign_members AS m WHERE assigned_on IS NOT NULL AND is_control IS NOT NULL"""
    scores_pdf = scores_pdf.merge(
        run_sql(medium_shop, ground_truth_sql).to_pandas(), how="outer"
    )
    assert (scores_pdf.came_back == scores_pdf.returned).all()
    scores_pdf["own"] = scores_pdf.control_probability.where(
        scores_pdf.is_control, scores_pdf.treated_probability
    )
    recency_auc = roc_auc(scores_pdf.latest, scores_pdf.came_back)
    assert roc_auc(scores_pdf.own, scores_pdf.came_back) > recency_auc - 0.01
    for _, group in scores_pdf.groupby(["campaign", "is_control"]):
        assert len(group) < 200 or abs(group.own.mean() - group.came_back.mean()) < 0.03
    assert len(Warehouse(spark, str(tmp_path)).names()) == 4


def test_send_list_excludes_control_group(spark, small_shop):
    candidates = collect_rows(reports.win_back_list(spark, small_shop))
    holdout_df = reports.win_back_holdout(spark, small_shop).where("is_control")
    control_ids = {row.customer_id for row in holdout_df.collect()}
    recipients = collect_rows(reports.win_back_send_list(spark, small_shop))
    assert len(recipients) < len(candidates)
    assert sorted(recipients) == sorted(
        row for row in candidates if row[0] not in control_ids
    )
