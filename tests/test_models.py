"""Evaluate the models on holdout data and check for target leakage."""

import os
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from rulebatch.catalog import get_area_queries
from rulebatch.models.anomalies import posting_anomaly_scores
from rulebatch.models.demand import forecast_visits, visit_demand_forecast
from rulebatch.models.late_payment import (
    LATE_PAYMENT_RISK,
    late_payment_risk_model,
    payment_reminders,
)
from rulebatch.models.loan_default import (
    LOAN_DEFAULT_RISK,
    loan_default_model,
    build_loan_examples,
)
from rulebatch.models.segments import FEATURES, SEGMENT_CENTRES, client_segments
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.tables import Store
from rulebatch.specs import sql_for
from tests.odd_extracts import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    connect_duckdb,
    create_df,
    collect_records,
    rows,
)


def auc(scores: pd.DataFrame, label_col: str) -> float:
    ranks = scores["risk"].rank()[scores[label_col]]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (len(scores) - len(ranks))


@pytest.mark.parametrize(
    ("query", "model", "outcomes", "least_auc"),
    [
        (late_payment_risk_model, LATE_PAYMENT_RISK, "held_out_bills", 0.70),
        (loan_default_model, LOAN_DEFAULT_RISK, "held_out_loans", 0.65),
    ],
)
def test_risk_model_holdout_auc(
    spark, large_source, output, query, model, outcomes, least_auc
):
    result = query(spark, large_source, output)
    assert_matches_sql(result.drop("risk"), large_source, sql_for(outcomes))
    scores = pd.DataFrame(collect_records(result))
    metadata = Store(spark, output)[model.scores].notes()
    assert scores["risk"].between(0, 1).all()
    assert scores["risk"].mean() == pytest.approx(
        scores[model.outcome].mean(), abs=0.03
    )
    assert auc(scores, model.outcome) > least_auc
    assert metadata["quality"]["auc"] == pytest.approx(auc(scores, model.outcome))
    assert os.path.isdir(metadata["model_path"])


def test_late_payment_model_does_not_leak_holdout_labels(spark, odd_source, source):
    tables = generate_edge_case_tables()
    for payment in tables["payments"]:
        if payment["due_on"] and payment["due_on"] >= date(2024, 7, 1):
            payment.update(paid_on=None, recorded_at=datetime(2030, 1, 1))
    result = late_payment_risk_model(spark, odd_source)
    assert_matches_sql(result.drop("risk"), odd_source, sql_for("held_out_bills"))
    masked_result = late_payment_risk_model(spark, source(**tables))
    assert collect_by_key(masked_result, "visit_id", "risk") == pytest.approx(
        collect_by_key(result, "visit_id", "risk")
    )


def test_bills_flagged_for_reminders_have_higher_late_rate(spark, sample_source):
    reminders = payment_reminders(
        spark, sample_source, as_of=date(2024, 8, 1), days_ahead=31
    )
    reminders = collect_by_key(reminders, "visit_id", "remind")
    outcomes = connect_duckdb(sample_source).sql("""
        SELECT DISTINCT visit_id, coalesce(paid_on > due_on, TRUE)
        FROM payments SEMI JOIN visits USING (visit_id)
        WHERE strftime(due_on, '%Y-%m') = '2024-08' AND coalesce(paid_on > DATE '2024-08-01', TRUE)
    """)
    is_late = dict(outcomes.fetchall())
    assert reminders.keys() == is_late.keys()
    late_rate = pd.Series(is_late).groupby(pd.Series(reminders)).mean()
    assert late_rate[True] > late_rate[False] + 0.2


def test_loan_features_ignore_payments_on_or_after_request_date(
    spark, odd_source, source
):
    cutoff = date(2024, 1, 1)
    tables = generate_edge_case_tables()
    for installment in tables["installments"]:
        if installment["paid_on"] and installment["paid_on"] >= cutoff:
            installment["paid_on"] = None
    full_df, masked_df = (
        build_loan_examples(
            Extracts(spark, source_dir), cutoff, cutoff + timedelta(1), date(2025, 3, 1)
        )
        for source_dir in (odd_source, source(**tables))
    )
    columns = ["loan_id", *LOAN_DEFAULT_RISK.categories, *LOAN_DEFAULT_RISK.numbers]
    assert rows(full_df, *columns) == rows(masked_df, *columns)


def test_loans_with_missing_values_are_scored(spark, odd_source):
    result = loan_default_model(spark, odd_source)
    assert_matches_sql(result.drop("risk"), odd_source, sql_for("held_out_loans"))
    assert all(0 <= risk <= 1 for (risk,) in rows(result, "risk"))


def test_segments_are_compact_and_match_nearest_stored_centroid(
    spark, sample_source, output
):
    result = client_segments(spark, sample_source, output)
    assert_matches_sql(
        result.drop("segment"), sample_source, sql_for("borrower_profiles")
    )
    clients = pd.DataFrame(collect_records(result))
    stored = pd.DataFrame(collect_records(Store(spark, output)[SEGMENT_CENTRES].read()))
    mean, stddev, centroids = (
        stored.pivot(index="segment", columns="feature", values=name)[
            list(FEATURES)
        ].to_numpy()
        for name in ("mean", "deviation", "centre")
    )
    features = np.c_[
        np.log1p(clients[["loan_count", "mean_amount"]]), clients["late_share"]
    ]
    scaled = (features - mean[0]) / stddev[0]
    squared_distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    assert scaled.mean(axis=0) == pytest.approx(0) and scaled.std(
        axis=0
    ) == pytest.approx(1)
    assert set(clients["segment"]) == set(range(5))
    assert (squared_distances.argmin(axis=1) == clients["segment"]).all()
    assert squared_distances.min(axis=1).sum() < 0.5 * (scaled**2).sum()


def test_identical_clients_share_a_segment(spark, source):
    source_dir = source(
        bank_clients=[dict(client_id=i) for i in range(3)],
        loans=[dict(loan_id=i, client_id=i, requested_amount=7) for i in range(3)],
    )
    assert len(set(rows(client_segments(spark, source_dir), "segment"))) == 1


def test_forecast_outperforms_flat_baseline(spark, large_source):
    result = visit_demand_forecast(spark, large_source)
    baseline_sql = sql_for("flat_visit_forecast")
    forecasts = pd.DataFrame(collect_records(result)).merge(
        pd.DataFrame(
            connect_duckdb(large_source).sql(baseline_sql).fetchall(),
            columns=result.columns,
        ),
        on=result.columns[:3],
        suffixes=("", "_flat"),
    )
    model_error, baseline_error = (
        (forecasts[column] - forecasts["actual_visits"]).abs().sum()
        for column in ("forecast_visits", "forecast_visits_flat")
    )
    assert (
        len(forecasts) == result.count() == forecasts["specialty_code"].nunique() * 59
    )
    assert model_error < 0.6 * baseline_error


def test_forecast_ignores_visits_in_forecast_horizon(spark, odd_source, source):
    tables = generate_edge_case_tables()
    tables["visits"] = [
        v for v in tables["visits"] if (v["visited_on"] or date.min).year < 2025
    ]
    full_rows, masked_rows = (
        rows(visit_demand_forecast(spark, source_dir).drop("actual_visits"))
        for source_dir in (odd_source, source(**tables))
    )
    assert full_rows == masked_rows
    assert all(forecast >= 0 for *_, forecast in full_rows)


def compute_daily_forecasts(spark, visit_count_fn):
    days = [date(2025, 1, 1) - timedelta(days_ago) for days_ago in range(1, 1200)]
    history = [(100, day, visit_count_fn(day)) for day in days]
    daily_df = create_df(
        spark, "specialty_code int, visited_on date, visits bigint", history
    )
    specialties_df = create_df(spark, "specialty_code int", [[100]])
    forecast_df = forecast_visits(
        daily_df, specialties_df, date(2025, 1, 1), date(2025, 2, 28)
    )
    return collect_by_key(forecast_df, "forecast_on", "forecast_visits")


def test_forecast_extrapolates_yearly_doubling(spark):
    forecasts = compute_daily_forecasts(spark, lambda day: 10 * 2 ** (day.year - 2021))
    assert forecasts[date(2025, 2, 1)] == pytest.approx(2 * 80, rel=0.02)


def test_seasonality_is_learned_from_all_years(spark):
    def visits_with_q1_peak(day):
        return 200 if day.month <= 3 and day.year <= 2023 else 100

    assert (
        130
        < compute_daily_forecasts(spark, visits_with_q1_peak)[date(2025, 2, 10)]
        < 160
    )


def test_injected_anomalies_rank_first(spark, source):
    def make_posting(i, number, **overrides):
        defaults = dict(paid_on=date(2024, 6, 1 + i % 2), paid_amount=Decimal(100))
        key = dict(
            posting_id=i,
            loan_id=1,
            installment_no=number,
            posted_at=datetime(2024, 6, 2),
        )
        return key | defaults | overrides

    reversal = dict(paid_on=None, paid_amount=None)
    anomalies = {
        "odd_amount": [make_posting(500, 1, paid_amount=Decimal(1000))],
        "odd_date": [make_posting(501, 2, paid_on=date(2023, 6, 1))],
        "repeated_reversals": [
            make_posting(502, 3, **reversal),
            make_posting(503, 3, **reversal),
        ],
        "no_installment": [make_posting(504, None)],
    }
    normal = [make_posting(i, i) for i in range(10, 400)]
    source_dir = source(
        installments=[
            dict(loan_id=1, installment_no=i, amount=Decimal(100)) for i in range(400)
        ],
        installment_postings=[
            *normal,
            *normal[:9],
            *(p for group in anomalies.values() for p in group),
        ],
    )
    ranked = rows(
        posting_anomaly_scores(spark, source_dir), "review_rank", "posting_id", "reason"
    )
    assert [rank for rank, *_ in ranked] == list(range(1, 396))
    assert {row[1:] for row in ranked[:5]} == {
        (p["posting_id"], reason) for reason, group in anomalies.items() for p in group
    }
    assert {reason for *_, reason in ranked[5:]} == {None}


def test_every_edge_case_posting_is_scored(spread_spark, odd_source):
    scores = collect_by_key(
        posting_anomaly_scores(spread_spark, odd_source), "posting_id", "score"
    )
    assert scores.keys() == {
        p["posting_id"] for p in generate_edge_case_tables()["installment_postings"]
    }
    assert all(score >= 0 for score in scores.values())


@pytest.mark.parametrize("query", list(get_area_queries("models").values()))
def test_empty_extracts_return_no_rows(spark, source, query):
    assert rows(query(spark, source())) == []
