"""Check that the models beat naive baselines on held-out data without target leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import run_sql, table
from tierwright.definitions import get_definition
from tierwright.models.demand import category_forecast
from tierwright.models.jobs import FORECAST_CUTOFF, PREDICTION_CUTOFF
from tierwright.models.late_shipment import predict_late_shipments
from tierwright.models.product_lines import predict_product_lines
from tierwright.models.recommendations import recommendations
from tierwright.models.repeat_purchase import predict_repeat_purchases
from tierwright.models.segments import MEASURES, customer_segments

CUTOFF = PREDICTION_CUTOFF
RFM_SCHEMA = "recency_days int, frequency long, monetary int"
SALES_SCHEMA = (
    "sls_cust_id long, sls_prd_key string, sls_ord_num string, sls_order_dt date"
)


@pytest.fixture
def sample(spark, data_root):
    return lambda name: spark.createDataFrame(
        run_sql(f"{data_root}/sf0.01", get_definition(name))
    )


def to_sorted_pandas(df, *sort_cols) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / positives / (len(labels) - positives)


def beats_constant_baseline(labels: pd.Series, probabilities: pd.Series) -> bool:
    return ((probabilities - labels) ** 2).mean() < labels.var(ddof=0)


def test_repeat_purchase_beats_baselines_without_leakage(sample):
    sales_df = sample("distinct_sales")
    predictions = to_sorted_pandas(
        predict_repeat_purchases(sales_df, CUTOFF), "sls_cust_id"
    )

    lines = sales_df.dropna(subset="sls_order_dt").toArrow().to_pandas()
    history = lines[lines.sls_order_dt < CUTOFF].groupby("sls_cust_id")
    holdout_customers = lines[
        lines.sls_order_dt.between(CUTOFF, CUTOFF + timedelta(179))
    ].sls_cust_id
    assert list(predictions.past_orders) == list(history.sls_ord_num.nunique())
    assert list(predictions.recency_days) == [
        (CUTOFF - day).days for day in history.sls_order_dt.max()
    ]
    assert list(predictions.bought_again) == list(
        predictions.sls_cust_id.isin(holdout_customers)
    )

    labels = predictions.bought_again
    assert beats_constant_baseline(labels, predictions.probability)
    recency_auc = area_under_curve(labels, -predictions.recency_days)
    assert area_under_curve(labels, predictions.probability) > recency_auc
    masked_predictions_df = predict_repeat_purchases(
        sales_df.where(F.col("sls_order_dt") < CUTOFF), CUTOFF
    )
    assert np.allclose(
        to_sorted_pandas(masked_predictions_df, "sls_cust_id").probability,
        predictions.probability,
        atol=1e-5,
    )


def test_insufficient_history_falls_back_to_50_percent_probability(spark):
    rows = [
        (1, "P", "O1", CUTOFF - timedelta(1)),
        (2, "P", "O2", CUTOFF),
        (3, "P", "O3", None),
    ]
    predictions_df = predict_repeat_purchases(table(spark, rows, SALES_SCHEMA), CUTOFF)
    assert predictions_df.collect() == [(1, 1, 1, False, 0.5)]


def test_identical_training_rows_are_aggregated_before_fitting(spark, monkeypatch):
    staged_counts = []

    def spy_stage(df, folder):
        staged_counts.extend(row["count"] for row in df.collect())
        return df

    monkeypatch.setattr("tierwright.models.logistic.stage", spy_stage)
    rows = [
        (customer, "P", f"O{customer}", CUTOFF - timedelta(200))
        for customer in range(50)
    ]
    assert (
        predict_repeat_purchases(table(spark, rows, SALES_SCHEMA), CUTOFF).count() == 50
    )
    assert staged_counts == [50]


def test_late_shipment_beats_baselines_without_leakage(spark, sample):
    sales_df = sample("wide_sales")
    order_keys = ["order_number", "customer_key"]
    predictions = to_sorted_pandas(
        predict_late_shipments(sales_df, CUTOFF), *order_keys
    )

    lines = (
        sales_df.dropna(subset=["order_date", "ship_date", "due_date"])
        .toArrow()
        .to_pandas()
    )
    orders = lines.assign(late=lines.ship_date > lines.due_date).groupby(order_keys)
    orders = orders.agg({"order_date": "min", "due_date": "min", "late": "max"})
    holdout = orders[orders.order_date >= CUTOFF]
    assert list(predictions.was_late) == list(holdout.late)
    assert list(predictions.promised_days) == [
        lead_time.days for lead_time in holdout.due_date - holdout.order_date
    ]

    labels = predictions.was_late
    assert beats_constant_baseline(labels, predictions.probability)
    promised_days_auc = area_under_curve(labels, -predictions.promised_days)
    assert area_under_curve(labels, predictions.probability) > promised_days_auc
    is_holdout = pd.MultiIndex.from_frame(lines[order_keys]).isin(holdout.index)
    lines.loc[is_holdout, "ship_date"] = date(2030, 1, 1)
    masked_predictions_df = predict_late_shipments(
        spark.createDataFrame(pa.table(lines), sales_df.schema), CUTOFF
    )
    assert np.allclose(
        to_sorted_pandas(masked_predictions_df, *order_keys).probability,
        predictions.probability,
        atol=1e-5,
    )


def test_recommendations_beat_popularity_baseline(sample):
    sales_df = sample("distinct_sales")
    actual = to_sorted_pandas(
        recommendations(sales_df, CUTOFF), "sls_cust_id", "choice_no"
    )
    lines = sales_df.dropna(subset="sls_order_dt").toArrow().to_pandas()
    history = lines[lines.sls_order_dt < CUTOFF]
    purchased = history.groupby("sls_cust_id").sls_prd_key.agg(set)
    holdout = (
        lines[lines.sls_order_dt >= CUTOFF].groupby("sls_cust_id").sls_prd_key.agg(set)
    )
    customer_counts = history.groupby("sls_prd_key").sls_cust_id.nunique()
    popular_products = customer_counts.sort_values(ascending=False).index

    hits = baseline_hits = 0
    assert set(actual.sls_cust_id) == set(purchased.index)
    for customer, recs in actual.groupby("sls_cust_id"):
        candidates = [
            product
            for product in popular_products
            if product not in purchased[customer]
        ]
        assert list(recs.choice_no) == list(range(1, min(10, len(candidates)) + 1))
        assert recs.sls_prd_key.is_unique and set(recs.sls_prd_key) <= set(candidates)
        assert recs.score.is_monotonic_decreasing
        hits += not holdout.get(customer, set()).isdisjoint(recs.sls_prd_key)
        baseline_hits += not holdout.get(customer, set()).isdisjoint(candidates[:10])
    assert hits > 1.3 * baseline_hits


def test_recommendations_with_few_candidate_products(spark, monkeypatch):
    monkeypatch.setattr("tierwright.models.recommendations.PLACES_PER_ROW", 2)
    before_cutoff = CUTOFF - timedelta(1)
    rows = [(1, product, "O1", before_cutoff) for product in ("A", "", "a")] + [
        (2, "A", "O2", before_cutoff)
    ]
    rows += [(2, "later", "O3", CUTOFF), (3, "undated", "O4", None)]
    actual_df = recommendations(table(spark, rows, SALES_SCHEMA), CUTOFF)
    assert sorted(actual_df.select("sls_cust_id", "sls_prd_key").collect()) == [
        (2, ""),
        (2, "a"),
    ]


def test_forecast_beats_previous_quarter_baseline(spark, data_root):
    query = (
        f"SELECT cat, order_date, sls_quantity FROM ({get_definition('dated_sales')})"
    )
    lines = run_sql(f"{data_root}/sf0.1", query)
    forecast = to_sorted_pandas(
        category_forecast(spark.createDataFrame(lines), FORECAST_CUTOFF)
    ).fillna("none")

    sales = lines.to_pandas().fillna({"cat": "none"})
    week = np.array([(day - FORECAST_CUTOFF).days // 7 for day in sales.order_date])
    baseline = sales[(week >= -13) & (week < 0)].groupby("cat").sls_quantity.sum() / 13
    assert (
        forecast.actual_units.sum()
        == sales[(week >= 0) & (week < 13)].sls_quantity.sum()
    )
    error = (forecast.forecast_units - forecast.actual_units).abs().sum()
    assert (
        error < 0.7 * (forecast.cat.map(baseline) - forecast.actual_units).abs().sum()
    )


def test_forecast_ignores_outliers_and_post_cutoff_sales(spark):
    def get_week_start(week):
        return FORECAST_CUTOFF + timedelta(weeks=week)

    rows = [
        (None, get_week_start(week), 2 if week % 52 < 4 else 1)
        for week in range(-104, 0)
    ] * 20
    rows += [
        (None, get_week_start(-3), 90_000),
        (None, get_week_start(-3), -1),
        (None, get_week_start(0), 777),
    ]
    rows += [
        ("retired", get_week_start(-400), 5),
        ("new", get_week_start(1), 5),
        (None, get_week_start(2), None),
    ]
    sales_df = table(spark, rows, "cat string, order_date date, sls_quantity int")
    forecast = to_sorted_pandas(
        category_forecast(sales_df, FORECAST_CUTOFF), "cat", "week_start"
    )
    assert list(forecast.cat) == ["retired"] * 13 + [None] * 13
    assert list(forecast.actual_units) == [0] * 13 + [777] + [0] * 12
    assert np.allclose(
        forecast.forecast_units, [0] * 13 + [40] * 4 + [20] * 9, rtol=0.02
    )


def test_forecast_seasonality_includes_older_years(spark):
    units_by_week = {week: 9 if week == -6 * 52 else 1 for week in range(-7 * 52, 0)}
    rows = [
        ("cat", FORECAST_CUTOFF + timedelta(weeks=week), n)
        for week, n in units_by_week.items()
    ]
    sales_df = table(spark, rows, "cat string, order_date date, sls_quantity int")
    forecast = to_sorted_pandas(
        category_forecast(sales_df, FORECAST_CUTOFF), "week_start"
    ).forecast_units
    assert 1.5 < forecast[0] < 2 and np.allclose(forecast[1:], 1)


def test_product_line_beats_majority_baseline_without_leakage(sample):
    products_df = sample("gold_dim_product")
    predictions = to_sorted_pandas(predict_product_lines(products_df), "product_key")
    labelled = predictions[predictions.prd_line != "n/a"]
    baseline_accuracy = labelled.prd_line.value_counts(normalize=True).max()
    assert (
        labelled.predicted_line == labelled.prd_line
    ).mean() > baseline_accuracy + 0.3
    assert predictions.confidence.between(0.25, 1).all()

    key = labelled[labelled.prd_line != "Road"].prd_key.mode()[0]
    relabelled_col = F.when(F.col("prd_key") == key, "Road").otherwise(
        F.col("prd_line")
    )
    new_predictions = to_sorted_pandas(
        predict_product_lines(products_df.withColumn("prd_line", relabelled_col)),
        "product_key",
    )
    is_relabelled = predictions.prd_key == key
    assert list(new_predictions[is_relabelled].confidence) == list(
        predictions[is_relabelled].confidence
    )


def test_product_line_prediction_requires_another_labelled_product(sample):
    label_col = F.when(F.col("product_key") == 100, "Road").otherwise("n/a")
    products_df = sample("gold_dim_product").where("product_key IN (100, 200)")
    null_features = {
        name: F.lit(None).cast("string") for name in ("product_name", "cat", "subcat")
    }
    predictions_df = predict_product_lines(
        products_df.withColumns({"prd_line": label_col, **null_features})
    )
    assert dict(predictions_df.select("product_key", "predicted_line").collect()) == {
        100: None,
        200: "Road",
    }


def test_segment_inertia_is_close_to_reference_k_means(sample):
    actual = to_sorted_pandas(
        customer_segments(sample("customer_rfm_scores").select(*MEASURES))
    )
    points = np.log1p(actual[list(MEASURES)].astype(float).clip(lower=0).to_numpy())
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def get_squared_distances(labels):
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in set(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    inertias = []
    for seed in range(8):
        labels = np.random.default_rng(seed).integers(5, size=len(points))
        for _ in range(60):
            labels = get_squared_distances(labels).argmin(axis=1)
        inertias.append(get_squared_distances(labels).min(axis=1).sum())

    actual_labels = actual.segment.to_numpy()
    assert set(actual_labels) == set(range(5))
    assert (
        get_squared_distances(actual_labels).argmin(axis=1) == actual_labels
    ).mean() > 0.97
    assert get_squared_distances(actual_labels)[
        np.arange(len(actual_labels)), actual_labels
    ].sum() < 1.05 * min(inertias)


def test_tightly_clustered_points_populate_all_segments(spark):
    rows = [(5, 1, 10)] * 150 + [(5, 1, 20_000 + n) for n in range(150)]
    actual = to_sorted_pandas(
        customer_segments(table(spark, rows, RFM_SCHEMA)), "monetary"
    )
    assert actual.segment.nunique() == 5 and actual.segment.is_monotonic_increasing
    assert actual.segment.value_counts().min() > 25


def test_customers_with_identical_rfm_share_a_segment(spark):
    rfm_df = table(spark, [(-3, 1, -5)] * 4, RFM_SCHEMA)
    assert {row.segment for row in customer_segments(rfm_df).collect()} == {0}
