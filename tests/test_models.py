"""Test that the models beat simple baselines on held-out data without data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from stampbook import sql_fragments as sql
from stampbook.models.lapse import CUTOFF_DATE, predict_churn, member_lapse_model
from stampbook.models.recommendations import product_recommendations
from stampbook.models.rejection import receipt_rejection_model, predict_rejections
from stampbook.models.segments import FEATURES, segment_members, member_segments
from stampbook.models.volume import daily_volume_forecast, forecast_volumes
from stampbook.reports.rfm import PURCHASE_SUMMARY_SQL
from stampbook.snapshot import Snapshot
from tests.brute_force import area_under_roc
from tests.support import (
    RUN_DATE,
    assert_matches_sql,
    create_df,
    collect_rows,
    fetch_sql_rows,
    transaction,
    transactions,
)

DAILY_VOLUMES_SQL = f"""
    SELECT cty_code, activity_timestamp::DATE AS day, count(*) AS sales
    FROM ({sql.MEMBER_ACTIVITY}) JOIN ({sql.CARD_COUNTRIES}) ON lty_id = internal_member_id
    GROUP BY ALL
"""


def to_pandas(df):
    return df.toArrow().to_pandas()


def get_sorted_probabilities(df) -> list[float]:
    return sorted(to_pandas(df).probability)


def products_by_card(folder: str, date_operator: str) -> dict[str, set[str]]:
    purchases = defaultdict(set)
    query = f"""
        SELECT loyalty_id, unnest({sql.PRODUCT_ENTRIES}) FROM staged_receipts
        WHERE loyalty_id NOTNULL AND ins_dt {date_operator} DATE '{RUN_DATE}'
    """
    for card, product in fetch_sql_rows(folder, query):
        purchases[card].add(product)
    return dict(purchases)


def test_rejection_model_scores_every_labeled_holdout_receipt(spark, snapshot):
    expected_sql = f"""
        SELECT sblp_transaction_id, loyalty_id, ins_dt, receipt_status = 'REJECTED' AS rejected
        FROM (SELECT DISTINCT * FROM staged_receipts)
        WHERE receipt_status IN ('APPROVED', 'REJECTED') AND ins_dt > DATE '{RUN_DATE}'
    """
    scored_df = receipt_rejection_model(spark, snapshot)
    assert_matches_sql(scored_df.drop("probability"), snapshot, expected_sql)
    assert to_pandas(scored_df).probability.between(0, 1).all()


def test_rejection_model_meets_auc_and_calibration_without_label_leakage(spark, medium):
    receipts_df = Snapshot(spark, medium).receipts.distinct()
    scored_pdf = to_pandas(predict_rejections(receipts_df, RUN_DATE))
    assert area_under_roc(scored_pdf.rejected, scored_pdf.probability) >= 0.7
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.rejected.mean(), abs=0.02
    )

    perturbed_columns = {
        "msg_code": F.concat_ws("/", "msg_code", "receipt_status"),
        "receipt_status": F.when(
            (F.col("ins_dt") > F.lit(RUN_DATE))
            & (F.col("receipt_status") == "REJECTED"),
            "APPROVED",
        ).otherwise(F.col("receipt_status")),
    }
    rescored_df = predict_rejections(
        receipts_df.withColumns(perturbed_columns), RUN_DATE
    )
    assert get_sorted_probabilities(rescored_df) == pytest.approx(
        sorted(scored_pdf.probability), abs=1e-4
    )


def test_churn_model_scores_every_member_with_history(spark, snapshot):
    expected_sql = f"""
        SELECT internal_member_id, count(*) FILTER (day < 0) AS past_transactions,
               count(*) FILTER (day BETWEEN 0 AND 59) = 0 AS lapsed
        FROM (SELECT *, activity_timestamp::DATE - DATE '{CUTOFF_DATE}' AS day
              FROM ({sql.MEMBER_ACTIVITY}))
        GROUP BY 1 HAVING past_transactions > 0
    """
    scored_df = member_lapse_model(spark, snapshot)
    assert_matches_sql(scored_df.drop("probability"), snapshot, expected_sql)
    assert to_pandas(scored_df).probability.between(0, 1).all()


def test_churn_model_meets_auc_and_calibration_without_temporal_leakage(spark, medium):
    transactions_df = Snapshot(spark, medium).transactions
    scored_pdf = to_pandas(predict_churn(transactions_df, CUTOFF_DATE))
    assert area_under_roc(scored_pdf.lapsed, scored_pdf.probability) >= 0.82
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.lapsed.mean(), abs=0.07
    )

    activity_ts = F.col("activity_timestamp")
    shifted_ts = F.when(
        activity_ts >= F.lit(CUTOFF_DATE), activity_ts + F.expr("INTERVAL 400 DAYS")
    ).otherwise(activity_ts)
    rescored_df = predict_churn(
        transactions_df.withColumn("activity_timestamp", shifted_ts), CUTOFF_DATE
    )
    assert get_sorted_probabilities(rescored_df) == pytest.approx(
        sorted(scored_pdf.probability), abs=1e-4
    )


def test_every_buyer_is_assigned_a_segment(spark, snapshot):
    segments_df = member_segments(spark, snapshot)
    assert_matches_sql(segments_df.drop("segment"), snapshot, PURCHASE_SUMMARY_SQL)
    assert to_pandas(segments_df).segment.isin(range(5)).all()


@pytest.mark.parametrize("size", ["medium", "large"])
def test_segments_explain_most_feature_variance(spark, request, size):
    members_pdf = to_pandas(member_segments(spark, request.getfixturevalue(size)))
    log_features = np.log1p(members_pdf[list(FEATURES)].astype(float))
    z_scores = (log_features - log_features.mean()) / log_features.std()
    residuals = z_scores - z_scores.groupby(members_pdf.segment).transform("mean")
    assert (residuals**2).sum().sum() <= 0.3 * (z_scores**2).sum().sum()
    mean_spend = z_scores.spend.groupby(members_pdf.segment).mean()
    assert (
        list(mean_spend.index) == list(range(5)) and mean_spend.is_monotonic_increasing
    )


def test_members_with_identical_features_share_a_segment():
    transactions_df = transactions(*[transaction(n, f"L{n}") for n in range(3)])
    assert (
        collect_rows(segment_members(transactions_df, RUN_DATE), "segment")
        == [(0,)] * 3
    )


def test_recommends_up_to_ten_unpurchased_products_per_card(spark, snapshot):
    past_purchases = products_by_card(snapshot, "<=")
    all_products = set().union(*past_purchases.values())
    recommendations_by_card = defaultdict(list)
    for card, *recommendation in sorted(
        collect_rows(product_recommendations(spark, snapshot))
    ):
        recommendations_by_card[card].append(recommendation)
    assert set(recommendations_by_card) == {
        card for card, products in past_purchases.items() if products < all_products
    }
    for card, recommendations in recommendations_by_card.items():
        ranks, products, scores = zip(*recommendations)
        unpurchased = all_products - past_purchases[card]
        assert ranks == tuple(range(1, min(10, len(unpurchased)) + 1))
        assert len(set(products) & unpurchased) == len(ranks)
        assert list(scores) == sorted(scores, reverse=True)


def test_recommendations_beat_popularity_baseline(spark, large):
    past_purchases = products_by_card(large, "<=")
    future_purchases = products_by_card(large, ">")
    buyer_counts = Counter(
        product for products in past_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = [
        (card, product)
        for card, products in past_purchases.items()
        for product in islice(
            (candidate for candidate in best_sellers if candidate not in products), 10
        )
    ]

    def count_hits(recommendations):
        return sum(
            product in future_purchases.get(card, ())
            for card, product in recommendations
        )

    recommendations = collect_rows(
        product_recommendations(spark, large), "loyalty_id", "product"
    )
    assert count_hits(recommendations) > 1.2 * count_hits(baseline)


def test_forecast_covers_four_weeks_for_every_country_with_history(spark, snapshot):
    expected_sql = f"""
        WITH volumes AS ({DAILY_VOLUMES_SQL})
        SELECT cty_code, day AS forecast_date, coalesce(sales, 0) AS actual
        FROM (SELECT DISTINCT cty_code, DATE '2020-10-01' + unnest(range(28))::INT AS day
              FROM volumes WHERE volumes.day < DATE '2020-10-01')
        LEFT JOIN volumes USING (cty_code, day)
    """
    forecast_df = daily_volume_forecast(spark, snapshot)
    assert_matches_sql(forecast_df.drop("forecast"), snapshot, expected_sql)
    assert to_pandas(forecast_df).forecast.between(0, 1e9).all()


def test_forecast_beats_trailing_four_week_mean(spark, large):
    baseline_sql = f"""
        SELECT cty_code, sum(sales) / 28 FROM ({DAILY_VOLUMES_SQL})
        WHERE day BETWEEN DATE '2020-09-03' AND DATE '2020-09-30' GROUP BY 1
    """
    daily_pdf = to_pandas(daily_volume_forecast(spark, large))
    baseline = daily_pdf.cty_code.map(dict(fetch_sql_rows(large, baseline_sql)))
    assert (daily_pdf.forecast - daily_pdf.actual).abs().sum() <= 0.7 * (
        baseline - daily_pdf.actual
    ).abs().sum()


def test_forecast_extrapolates_weekly_seasonality_and_trend_without_leakage():
    start_date = date(2020, 10, 1)

    def expected_volume(offset):
        return (3000 + 5 * offset) * [1, 1, 1, 1, 1, 2, 0][offset % 7]

    history = [
        (1, start_date + timedelta(n), expected_volume(n))
        for n in range(-280, 0)
        if expected_volume(n)
    ]
    volumes_df = create_df(
        "cty_code smallint, day date, actual bigint", [*history, (1, start_date, 10**9)]
    )
    forecast = list(
        to_pandas(
            forecast_volumes(volumes_df, start_date).orderBy("forecast_date")
        ).forecast
    )
    assert forecast == pytest.approx(
        [expected_volume(n) for n in range(28)], rel=0.03, abs=1
    )
