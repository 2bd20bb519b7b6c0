"""Evaluate models on post-cutoff holdout data against naive baselines."""

import datetime as dt
import shutil
from types import SimpleNamespace

import duckdb
import numpy as np
import pandas as pd
import pytest

from starloom.models import (
    attribution,
    demand,
    detractors,
    recommendations,
    repeat_purchase,
    segments,
)
from starloom.sources.exports_sql import WITH_EXPORTS
from tests.awkward import write_exports
from tests.support import assert_same_rows, at, make_export_df, rows_of, run_sql, table


def to_pandas(df):
    return df.toArrow().to_pandas()


def select(sql, exports_dir):
    return run_sql(f"{WITH_EXPORTS} {sql}", exports_dir)[1]


def area_under_curve(scores, labels):
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_segment_inertia_is_close_to_best_local_kmeans_run(spark, large_exports):
    segments_pdf = to_pandas(segments.customer_segments(spark, large_exports))
    features = np.log1p(segments_pdf[list(segments.MEASURES)].clip(lower=0).to_numpy())
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_centroid_distances(labels):
        return squared_distances(
            features,
            [features[labels == label].mean(axis=0) for label in np.unique(labels)],
        )

    def compute_kmeans_inertia(seed):
        distances = squared_distances(
            features, np.random.default_rng(seed).choice(features, 5, replace=False)
        )
        for _ in range(40):
            distances = compute_centroid_distances(distances.argmin(axis=1))
        return distances.min(axis=1).sum()

    model_distances = compute_centroid_distances(segments_pdf.segment.to_numpy())
    assert (model_distances.argmin(axis=1) == segments_pdf.segment).mean() > 0.98
    assert model_distances[
        np.arange(len(features)), segments_pdf.segment
    ].sum() < 1.05 * min(map(compute_kmeans_inertia, range(10)))


def test_repeat_purchase_auc_matches_or_beats_recency_baseline(spark, large_exports):
    predictions_pdf = to_pandas(
        repeat_purchase.repeat_purchase_model(spark, large_exports).orderBy(
            "customer_id"
        )
    )
    ground_truth = select(
        """SELECT customer_id, count(*) FILTER (order_date < '2024-04-01') AS past,
            bool_or(order_date >= '2024-04-01' AND order_date < '2024-07-01'),
            max(order_date) FILTER (order_date < '2024-04-01')
        FROM last_order WHERE customer_id IS NOT NULL GROUP BY 1 HAVING past > 0""",
        large_exports,
    )
    assert list(
        zip(
            predictions_pdf.customer_id,
            predictions_pdf.past_orders,
            predictions_pdf.bought,
        )
    ) == [row[:3] for row in ground_truth]
    recency = pd.Series([row[3] for row in ground_truth])
    assert area_under_curve(
        predictions_pdf.probability, predictions_pdf.bought
    ) >= area_under_curve(recency, predictions_pdf.bought)
    assert (
        (predictions_pdf.probability - predictions_pdf.bought) ** 2
    ).mean() < 0.8 * predictions_pdf.bought.var()


def test_detractor_model_beats_base_rate_baseline(spark, large_exports):
    predictions_pdf = to_pandas(detractors.nps_detractor_model(spark, large_exports))
    holdout_sql = "SELECT nps_id, score <= 6 FROM last_response WHERE score BETWEEN 0 AND 10 AND responded_at >= '2024-01-01'"
    assert sorted(zip(predictions_pdf.nps_id, predictions_pdf.is_detractor)) == select(
        holdout_sql, large_exports
    )
    assert (
        (predictions_pdf.probability - predictions_pdf.is_detractor) ** 2
    ).mean() < 0.92 * predictions_pdf.is_detractor.var()


def test_demand_forecast_beats_last_week_baseline(spark, large_exports):
    forecast_pdf = to_pandas(demand.product_demand_forecast(spark, large_exports))
    weekly_sales = select(
        """SELECT product_id, date_trunc('week', order_date)::DATE, sum(quantity)
        FROM last_item JOIN last_order USING (order_id)
        WHERE quantity > 0 AND product_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL""",
        large_exports,
    )
    units_sold = {(product, week): quantity for product, week, quantity in weekly_sales}
    assert len(forecast_pdf) == 4 * len(
        {product for product, week in units_sold if week < dt.date(2024, 6, 3)}
    )
    assert list(forecast_pdf.actual_units) == [
        units_sold.get(key, 0)
        for key in zip(forecast_pdf.product_id, forecast_pdf.week_start)
    ]
    last_week_units = [
        units_sold.get((product, dt.date(2024, 5, 27)), 0)
        for product in forecast_pdf.product_id
    ]
    model_error = (forecast_pdf.forecast_units - forecast_pdf.actual_units).abs().sum()
    assert model_error < (forecast_pdf.actual_units - last_week_units).abs().sum()


def test_expected_unit_totals_are_unbiased_for_slow_and_fast_movers(
    spark, large_exports
):
    forecast_pdf = to_pandas(demand.product_demand_totals(spark, large_exports))
    history = select(
        """SELECT product_id, sum(quantity)::BIGINT, sum(IF(order_date >= '2024-04-08', quantity, 0)) / 8,
            sum(IF(order_date >= '2024-05-27', quantity, 0))::BIGINT
        FROM last_item JOIN last_order USING (order_id)
        WHERE quantity > 0 AND product_id IS NOT NULL AND order_date < '2024-06-03' GROUP BY ALL""",
        large_exports,
    )
    joined_pdf = forecast_pdf.merge(
        pd.DataFrame(
            history, columns=["product_id", "volume", "recent_mean", "last_week"]
        )
    )
    assert len(joined_pdf) == len(forecast_pdf) == 4 * len(history)
    assert joined_pdf.is_slow.equals(joined_pdf.volume <= joined_pdf.volume.median())
    totals_pdf = joined_pdf.groupby("is_slow").sum(numeric_only=True)
    tolerance = (
        0.1 * totals_pdf.actual_units
        + (totals_pdf.recent_mean - totals_pdf.actual_units).abs()
    )
    assert (
        (totals_pdf.expected_units - totals_pdf.actual_units).abs() <= tolerance
    ).all()
    model_errors, baseline_errors = (
        (joined_pdf[column] - joined_pdf.actual_units) ** 2 / joined_pdf.volume
        for column in ("expected_units", "last_week")
    )
    assert model_errors.sum() < baseline_errors.sum()


def test_intermittent_demand_has_zero_median_but_contributes_to_mean_total(spark):
    cutoff = dt.datetime(2024, 6, 3)
    weekly_sales = [
        (
            1 if weeks_ago % 5 else 2 + weeks_ago,
            cutoff - dt.timedelta(weeks=weeks_ago),
            4,
        )
        for weeks_ago in range(1, 31)
    ]
    sales_df = table(
        spark,
        "product_id bigint, order_date timestamp_ntz, quantity bigint",
        *weekly_sales,
    )
    forecast_pdf = to_pandas(demand.forecast_demand(sales_df, cutoff.date(), 1))
    assert list(forecast_pdf[forecast_pdf.forecast_units > 0].product_id) == [1]
    assert forecast_pdf.mean_units.sum() == pytest.approx(4)


def test_total_forecast_applies_prior_year_seasonality():
    flat_history = {week: 100 for week in range(-80, 0)}
    assert (
        demand.forecast_total_units(
            flat_history | {week: 200 for week in range(-51, -46)}, 3
        )
        == 200
    )
    assert demand.forecast_total_units({week: 70 for week in range(-9, 0)}, 3) == 70


def test_recommendations_beat_popularity_baseline(spark, large_exports):
    recs_pdf = to_pandas(
        recommendations.product_recommendations(spark, large_exports)
    ).sort_values("rec_rank")
    purchases = select(
        """SELECT DISTINCT customer_id, product_id, order_date < '2024-04-01'
        FROM raw_sales_order_item JOIN last_order USING (order_id) JOIN first_product USING (product_id)
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL""",
        large_exports,
    )
    train_pdf = pd.DataFrame(
        [row[:2] for row in purchases if row[2]], columns=["customer_id", "product_id"]
    )
    holdout_purchases = {row[:2] for row in purchases if not row[2]}
    popular_products = list(
        train_pdf.groupby("product_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    purchased_by_customer = train_pdf.groupby("customer_id").product_id.agg(set)
    recs_by_customer = recs_pdf.groupby("customer_id").agg(list)
    assert list(recs_by_customer.index) == list(purchased_by_customer.index)

    best_seller_hits = 0
    for (customer, ranks, products, scores), purchased in zip(
        recs_by_customer.itertuples(), purchased_by_customer
    ):
        best_sellers = [
            product
            for product in popular_products[: len(purchased) + 10]
            if product not in purchased
        ][:10]
        best_seller_hits += sum(
            (customer, product) in holdout_purchases for product in best_sellers
        )
        assert ranks == list(range(1, len(best_sellers) + 1))
        assert len(set(products) - purchased) == len(ranks)
        assert scores == sorted(scores, reverse=True)
    assert (
        len(holdout_purchases & set(zip(recs_pdf.customer_id, recs_pdf.product_id)))
        > 1.5 * best_seller_hits
    )


def test_candidates_are_top_scoring_items_limited_to_purchase_count_plus_k(spark):
    rng = np.random.default_rng(3)
    purchase_counts = [1, 4, 30, 59]
    user_factors, item_factors = (
        rng.integers(-2, 3, (n, recommendations.FACTORS)).astype(float)
        for n in (len(purchase_counts), 60)
    )
    factor_dfs = [
        table(spark, "id int, features array<float>", *enumerate(matrix.tolist()))
        for matrix in (user_factors, item_factors)
    ]
    model = SimpleNamespace(userFactors=factor_dfs[0], itemFactors=factor_dfs[1])
    candidates_df = recommendations._generate_candidates(
        model, table(spark, "user bigint, count bigint", *enumerate(purchase_counts)), 3
    )
    assert rows_of(candidates_df) == sorted(
        (user, item, scores[item])
        for user, scores in enumerate(user_factors @ item_factors.T)
        for item in np.argsort(-scores, kind="stable")[: purchase_counts[user] + 3]
    )


def test_recommends_remaining_products_when_customer_purchased_nearly_all(spark):
    purchases_df = table(
        spark,
        "customer_id bigint, product_id bigint",
        *((1, n) for n in range(2, 40)),
        (2, 1),
        (2, 1),
        (2, 2),
    )
    recs = rows_of(recommendations.recommend_products(purchases_df, 3).drop("score"))
    assert recs == [(1, 1, 1), (2, 1, 3), (2, 2, 4), (2, 3, 5)]


@pytest.mark.parametrize("buyers", [12, 78, 80])
def test_recommendations_stay_within_customer_cluster_on_small_datasets(spark, buyers):
    rng = np.random.default_rng(0)
    purchases = [
        (buyer, 100 * (buyer % 2) + int(n))
        for buyer in range(buyers)
        for n in rng.choice(8, 5, replace=False)
    ]
    recs = rows_of(
        recommendations.recommend_products(
            table(spark, "customer_id bigint, product_id bigint", *purchases), 2
        )
    )
    assert [product // 100 for _, _, product, _ in recs] == [
        buyer % 2 for buyer in range(buyers) for _ in range(2)
    ]


def test_attribution_credits_first_touch_source(spark, tmp_path):
    sessions = [
        (1, "01", "Social"),
        (1, "02", "search"),
        (2, "01", "display"),
        (3, "01", " display"),
        (None, "01", "direct"),
    ]
    orders = [(1, "02", 100.0), (1, "03", 7.0), (3, "20", 20.0), (None, "01", 3.0)]
    exports_dir = write_exports(
        tmp_path,
        web_session=[
            {
                "session_id": session_id,
                "customer_id": customer,
                "started_at": at(f"2024-01-{day}"),
                "source": source,
            }
            for session_id, (customer, day, source) in enumerate(sessions)
        ],
        sales_order=[
            {
                "order_id": order_id,
                "customer_id": customer,
                "order_date": at(f"2024-01-{day}"),
                "total_amount": amount,
            }
            for order_id, (customer, day, amount) in enumerate(orders)
        ],
    )
    assert rows_of(attribution.multi_touch_attribution_model(spark, exports_dir)) == [
        (attribution.NO_SESSION, 0, 0, 3, 30.0, None, 30.0),
        ("direct", 0, 0, 0, 0.0, 0.0, 0.0),
        ("display", 2, 2, 0, 0.0, 0.0, 0.0),
        ("search", 1, 0, 1, 100.0, 1.0, 50.0),
        ("social", 1, 1, 0, 0.0, 1.0, 50.0),
    ]


def test_attribution_allocates_all_revenue_and_includes_every_source(
    spark, large_exports
):
    attribution_pdf = to_pandas(
        attribution.multi_touch_attribution_model(spark, large_exports)
    )
    [(total_revenue,)] = select(
        "SELECT sum(total_amount) FROM last_order", large_exports
    )
    assert attribution_pdf.attributed_revenue.sum() == pytest.approx(total_revenue)
    assert attribution_pdf.removal_effect.dropna().between(0, 1).all()
    sources_sql = "SELECT DISTINCT coalesce(nullif(lower(trim(source)), ''), 'unknown') FROM last_session"
    assert set(attribution_pdf.source) == {
        attribution.NO_SESSION,
        *(source for (source,) in select(sources_sql, large_exports)),
    }


def test_attribution_credits_only_converting_campaign_among_hundreds(spark):
    # Each customer has two campaign touchpoints and converts only if the first is campaign 7.
    paths = [
        (first_touch, (first_touch + offset) % 300)
        for first_touch in range(300)
        for offset in range(1, 11)
    ]
    sessions = [
        (n, at(f"2024-01-0{step + 1}"), f"c{path[step]}")
        for n, path in enumerate(paths)
        for step in (0, 1)
    ]
    orders = [
        (n, at("2024-01-03"), 10.0) for n, path in enumerate(paths) if path[0] == 7
    ]
    attribution_df = attribution.attribute_revenue(
        make_export_df(
            spark,
            "customer_id bigint, started_at timestamp_ntz, source string",
            *sessions,
        ),
        make_export_df(
            spark,
            "customer_id bigint, order_date timestamp_ntz, total_amount double",
            *orders,
        ),
    )
    revenue_by_source = dict(
        rows_of(attribution_df.select("source", "attributed_revenue"))
    )
    assert len(revenue_by_source) == 301 and sum(
        revenue_by_source.values()
    ) == pytest.approx(100)
    assert revenue_by_source["c7"] > 90


@pytest.mark.parametrize(
    ("model", "outcome", "changes"),
    [
        (
            repeat_purchase.repeat_purchase_model,
            "bought",
            {
                "sales_order": "IF(order_date >= '2024-04-01', NULL, customer_id) AS customer_id",
                "web_session": "IF(started_at >= '2024-04-01', NULL, customer_id) AS customer_id",
            },
        ),
        (
            detractors.nps_detractor_model,
            "is_detractor",
            {
                "nps_response": "IF(responded_at >= '2024-01-01', 10 - score, score) AS score"
            },
        ),
        (
            demand.product_demand_forecast,
            "actual_units",
            {
                "sales_order": "IF(order_date >= '2024-06-03', NULL, order_date) AS order_date"
            },
        ),
        (
            recommendations.product_recommendations,
            "",
            {
                "sales_order": "IF(order_date >= '2024-04-01', NULL, order_date) AS order_date"
            },
        ),
    ],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, small_exports, tmp_path, model, outcome, changes
):
    shutil.copytree(small_exports, tmp_path / "changed", copy_function=shutil.copyfile)
    for table_name, replace_expr in changes.items():
        modified_table = duckdb.sql(
            f"SELECT * REPLACE ({replace_expr}) FROM '{small_exports}/raw_{table_name}.parquet'"
        )
        modified_table.write_parquet(
            str(tmp_path / "changed" / f"raw_{table_name}.parquet"), use_tmp_file=False
        )
    expected = rows_of(model(spark, small_exports).drop(outcome))
    actual = rows_of(model(spark, str(tmp_path / "changed")).drop(outcome))
    assert expected
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "model",
    [
        segments.customer_segments,
        repeat_purchase.repeat_purchase_model,
        detractors.nps_detractor_model,
        demand.product_demand_forecast,
        demand.product_demand_totals,
        recommendations.product_recommendations,
    ],
)
def test_models_handle_edge_case_and_empty_exports(
    spark, awkward_exports, tmp_path, model
):
    predictions_pdf = to_pandas(model(spark, awkward_exports))
    assert len(predictions_pdf) and predictions_pdf.notna().all(axis=None)
    assert model(spark, write_exports(tmp_path)).isEmpty()
