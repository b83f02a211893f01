"""Test the models for accuracy on the six-month holdout, target leakage, and valid output on edge-case data."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from claimstar.defaults import FIRST_BUSINESS_DAY, TRAINING_CUTOFF
from claimstar.models import jobs
from claimstar.models.billing_anomalies import score_billing_anomalies
from claimstar.models.denial_risk import build_claim_features, fit_denial_model
from claimstar.models.member_cost import predict_member_cost, with_actual_paid
from claimstar.models.segments import FEATURES
from claimstar.models.volume_forecast import forecast_volume
from claimstar.sources.source import Source
from tests.rows import claim, line, provider
from tests.support import (
    assert_same_rows,
    make_df,
    run_sql,
    make_source,
    run_reference_sql,
    texts,
    to_tuples,
)


def test_denial_model_meets_auc_and_calibration_thresholds(spark, sample_dir):
    scored = jobs.denial_risk_model(spark, sample_dir).toArrow().to_pandas()
    outcomes = run_sql(
        sample_dir,
        "SELECT claim_id, claim_status FROM claims WHERE claim_status IN ('Paid', 'Denied')",
    )
    labeled = scored.merge(outcomes.to_pandas())
    is_denied = labeled.claim_status == "Denied"
    roc_auc = (
        labeled.denial_probability.rank()[is_denied].mean() - (is_denied.sum() + 1) / 2
    ) / (~is_denied).sum()
    assert roc_auc >= 0.68
    assert labeled.denial_probability.mean() == pytest.approx(
        is_denied.mean(), abs=0.02
    )


def test_denial_model_scores_every_edge_case_claim(spark, odd_dir):
    scored = jobs.denial_risk_model(spark, odd_dir).toArrow()
    expected = run_sql(
        odd_dir, "SELECT claim_id FROM claims WHERE year(processed_date) >= 2026"
    )
    assert_same_rows(scored, expected, ["denial_probability"])
    assert all(
        0 <= probability <= 1
        for probability in scored["denial_probability"].to_pylist()
    )


def test_denial_features_have_no_target_leakage(spark, odd_dir):
    source = Source(spark, odd_dir)
    masked = source.claims.drop(
        "denial_reason", "total_allowed", "total_paid", "member_liability"
    )
    features = build_claim_features(
        source.with_tables(claims=masked.withColumn("claim_status", lit("Pending")))
    )
    assert texts(features.drop("denied")) == texts(
        build_claim_features(source).drop("denied")
    )


def test_training_data_without_denials_yields_low_probabilities(spark):
    features = build_claim_features(
        make_source(spark, claims=[claim(f"C{n}") for n in range(98)])
    )
    assert all(
        0 < probability <= 0.01
        for _, probability in to_tuples(fit_denial_model(features).score(features))
    )


def test_rare_specialty_effect_applies_to_unseen_provider(spark):
    providers = [provider(f"P{n}", specialty=f"S{n}") for n in range(101)] + [
        provider("new", specialty="S100")
    ]
    claims = [
        claim(
            f"C{n}-{k}",
            provider_id=f"P{n}",
            claim_status="Denied" if k < (16 if n == 100 else 3) else "Paid",
        )
        for n in range(101)
        for k in range(20 if n == 100 else 30)
    ]
    claims.append(claim("scored", provider_id="new", claim_status="Pending"))
    features = build_claim_features(
        make_source(spark, providers=providers, claims=claims)
    )
    probabilities = dict(to_tuples(fit_denial_model(features).score(features)))
    assert probabilities["scored"] > 0.5 > 4 * probabilities["C0-0"]


@pytest.mark.parametrize(
    ("table", "day"), [("members", "enrollment_date"), ("claims", "service_date")]
)
def test_member_cost_model_stays_accurate_with_one_year_of_history(
    spark, sample_dir, table, day
):
    source = Source(spark, f"{sample_dir}/../sf0.1")
    recent = source.with_tables(
        **{table: getattr(source, table).where(f"year({day}) >= 2025")}
    )
    result = with_actual_paid(
        predict_member_cost(recent, TRAINING_CUTOFF), recent.claims, TRAINING_CUTOFF
    )
    members = result.toArrow().to_pandas().astype({"actual_paid": float})
    assert (
        members.nlargest(len(members) // 10, "predicted_paid").actual_paid.mean()
        >= 2 * members.actual_paid.mean()
    )
    assert members.predicted_paid.sum() == pytest.approx(
        members.actual_paid.sum(), rel=0.4
    )


def test_member_cost_model_meets_top_decile_lift_and_calibration_thresholds(
    spark, sample_dir
):
    result = jobs.member_cost_model(spark, sample_dir).toArrow()
    assert_same_rows(
        result, run_reference_sql(sample_dir, "actual_member_cost"), ["predicted_paid"]
    )
    members = result.to_pandas().astype({"actual_paid": float})
    assert (
        members.nlargest(len(members) // 10, "predicted_paid").actual_paid.mean()
        >= 3 * members.actual_paid.mean()
    )
    assert members.predicted_paid.sum() == pytest.approx(
        members.actual_paid.sum(), rel=0.3
    )


def test_member_cost_model_ignores_data_after_training_cutoff(spark, odd_dir):
    source = Source(spark, odd_dir)
    pre_cutoff_source = source.with_tables(
        claims=source.claims.where(
            "year(service_date) < 2026 AND year(processed_date) < 2026"
        ),
        member_plan_history=source.member_plan_history.where(
            "year(effective_date) < 2026"
        ),
    )
    predicted = dict(to_tuples(predict_member_cost(source, TRAINING_CUTOFF)))
    assert predicted == pytest.approx(
        dict(to_tuples(predict_member_cost(pre_cutoff_source, TRAINING_CUTOFF)))
    )
    assert len(set(predicted.values())) > 1
    assert all(0 <= cost < np.inf for cost in predicted.values())


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    result = jobs.monthly_volume_forecast(spark, sample_dir).toArrow()
    expected = run_reference_sql(sample_dir, "actual_monthly_volume")
    assert_same_rows(result, expected.drop_columns("year_before"), ["forecast_claims"])
    abs_error = sum(
        abs(pred - actual)
        for pred, actual in to_tuples(result, "forecast_claims", "actual_claims")
    )
    assert abs_error < sum(
        abs(pred - actual)
        for pred, actual in to_tuples(expected, "year_before", "actual_claims")
    )


def test_forecast_extrapolates_trend_and_seasonality_ignoring_holdout_data(spark):
    def expected_volume(month):
        return 400 * 1.5 ** (month / 12) * (1.3 if month % 12 < 2 else 1)

    months = make_df(
        spark,
        "month int, n int",
        [(m, round(expected_volume(m)) if m < 48 else 1) for m in range(54)],
    )
    claims = months.selectExpr(
        "'unknown' AS provider_id",
        "add_months(DATE '2022-01-15', month) AS service_date",
        "explode(sequence(1, n))",
    )
    forecast = forecast_volume(
        claims, make_source(spark).providers, FIRST_BUSINESS_DAY, TRAINING_CUTOFF
    )
    assert texts(forecast) == [
        (None, f"2026-0{m + 1}", pytest.approx(expected_volume(48 + m), rel=0.01), 1)
        for m in range(6)
    ]


def test_provider_segments_have_low_within_cluster_variance(spark, source_dir):
    result = (
        jobs.provider_segments(spark, source_dir)
        .toArrow()
        .sort_by("provider_id")
        .to_pandas()
    )
    expected = (
        run_reference_sql(source_dir, "provider_features")
        .sort_by("provider_id")
        .to_pandas()
    )
    assert result.provider_id.tolist() == expected.provider_id.tolist()
    assert result[FEATURES].to_numpy() == pytest.approx(expected[FEATURES].to_numpy())

    scaled = (result[FEATURES] - result[FEATURES].mean()) / result[FEATURES].std()
    centroids = scaled.groupby(result.segment).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert centroids.index.tolist() == list(range(6))
    assert (
        squared_distances[result.index, result.segment].sum()
        <= 0.4 * (scaled.to_numpy() ** 2).sum()
    )
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.95


def test_injected_billing_anomalies_rank_first(spark):
    # Synthetic billing data: 30 typical providers, 5 hospitals with legitimately high prices, and 3 anomalous providers.
    rng = random.Random(0)
    prices = {
        "visit 1": 50,
        "visit 2": 100,
        "visit 3": 400,
        "scan 1": 300,
        "test 1": 20,
    }
    profiles = {f"P{n}": ("Professional", 1, [6, 3, 1, 1, 3], 120) for n in range(30)}
    profiles |= {f"H{n}": ("Institutional", 10, [6, 3, 1, 1, 3], 120) for n in range(5)}
    profiles |= {
        "overcharges": ("Professional", 2.5, [6, 3, 1, 1, 3], 3000),
        "upcodes": ("Professional", 1, [0, 1, 9, 1, 3], 120),
        "only scans": ("Professional", 1, [0, 0, 0, 1, 0], 120),
        "one odd line": ("Professional", 3, [0, 0, 1, 0, 0], 1),
    }
    lines = [
        line(
            name,
            n,
            procedure_code=code,
            billed_amount=f"{prices[code] * markup * rng.lognormvariate(0, 0.2):.2f}",
        )
        for name, (_, markup, code_weights, line_count) in profiles.items()
        for n, code in enumerate(rng.choices(list(prices), code_weights, k=line_count))
    ]
    source = make_source(
        spark,
        providers=[provider(name) for name in profiles],
        procedure_codes=[
            {"procedure_code": code, "category": code.split()[0]} for code in prices
        ],
        claims=[
            claim(name, provider_id=name, claim_type=profile[0])
            for name, profile in profiles.items()
        ],
        claim_lines=lines,
    )
    ranked = texts(
        score_billing_anomalies(source),
        "anomaly_rank",
        "provider_id",
        "main_signal",
        "anomaly_score",
    )
    assert len(ranked) == len(profiles)
    assert dict(row[1:3] for row in ranked[:3]) == {
        "overcharges": "price",
        "upcodes": "intensity",
        "only scans": "mix",
    }
    assert ranked[2][3] > 3 * ranked[3][3]


def test_overcharger_without_specialty_peers_ranks_first_and_unknown_codes_are_scored(
    spark,
):
    charges = {f"P{n}": ("X1", 100 + n) for n in range(20)} | {
        "alone": ("X1", 5000),
        "unlisted": (None, 100),
    }
    source = make_source(
        spark,
        providers=[
            provider(name, specialty="Rare" if name == "alone" else "Heart")
            for name in charges
        ],
        procedure_codes=[{"procedure_code": "X1", "category": "visit"}],
        claims=[claim(name, provider_id=name) for name in charges],
        claim_lines=[
            line(name, n, procedure_code=code, billed_amount=price)
            for name, (code, price) in charges.items()
            for n in range(40)
        ],
    )
    ranked = texts(
        score_billing_anomalies(source),
        "anomaly_rank",
        "provider_id",
        "main_signal",
        "line_count",
    )
    assert ranked[:2] == [(1, "alone", "price", 40), (2, "unlisted", "mix", 40)]


def test_anomaly_scores_are_finite_on_edge_case_data(spark, odd_dir):
    scores = dict(
        to_tuples(
            jobs.billing_anomaly_scores(spark, odd_dir), "provider_id", "anomaly_score"
        )
    )
    assert scores.keys() == set(
        run_sql(odd_dir, "SELECT provider_id FROM claims")[0].to_pylist()
    )
    assert all(0 <= score < np.inf for score in scores.values())
