import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest

from lendwheel.jobs import modelling
from lendwheel.models.forecast import country_revenue_forecast
from lendwheel.models.odds import compute_odds_ratios
from lendwheel.models.segments import segment_borrowers
from lendwheel.models.tier_cutoffs import learned_tier_cutoffs
from lendwheel.sources.tables import read_loan_book, read_table
from lendwheel.statements import load_statement
from lendwheel.storage.stored import StoredTable
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    application,
    assert_same_rows,
    index_by_key,
    append_input_files,
    make_input_df,
    loan,
    order,
    records,
    run_sql,
    read_table_rows,
)

PROFILE_COLUMNS = ["credit_score", "ltv_ratio", "dti_ratio"]
VALID_RANGE_FILTER = "300 <= credit_score <= 850 and 0 < ltv_ratio <= 3"


def load_application_outcomes(data_dir):
    return pd.DataFrame(run_sql(data_dir, load_statement("application_outcomes")))


def make_funded_loan_tables(spark, borrowers):
    """Build the application and loan DataFrames from (application overrides, defaulted) pairs."""
    applications = [
        application(i, **overrides) for i, (overrides, _) in enumerate(borrowers)
    ]
    loans = [
        loan(i, i, status="Default" if defaulted else "Current")
        for i, (_, defaulted) in enumerate(borrowers)
    ]
    return make_input_df(spark, "applications", applications), make_input_df(
        spark, "loan_performance", loans
    )


def make_random_profile(rng):
    return dict(
        zip(
            PROFILE_COLUMNS,
            (rng.randrange(500, 800), rng.uniform(0.5, 1.5), rng.random()),
        )
    )


def compute_roc_auc(risk, defaulted):
    positives = defaulted.sum()
    rank_sum = risk.rank()[defaulted].sum() - positives * (positives + 1) / 2
    return rank_sum / positives / (len(risk) - positives)


def test_odds_ratios_maximise_likelihood(spark, medium_data):
    rows = load_application_outcomes(medium_data).query(
        f"{VALID_RANGE_FILTER} and 0 < dti_ratio <= 3"
    )
    decided = rows[rows.decision.isin(["Approved", "Declined"])]
    funded = rows[rows.funded]
    labels = {"approval": decided.decision == "Approved", "default": funded.defaulted}

    fitted = compute_odds_ratios(*read_loan_book(spark, medium_data)).collect()

    for target, label in labels.items():
        terms = [row for row in fitted if row.target == target]
        assert [row[1:3] for row in terms] == [
            (name, len(label)) for name in ["intercept", *PROFILE_COLUMNS]
        ]
        features = rows.loc[label.index, PROFILE_COLUMNS].to_numpy()
        design = np.column_stack(
            [np.ones(len(label)), (features - features.mean(0)) / features.std(0)]
        )
        predicted = 1 / (
            1 + np.exp(-design @ np.log([row.odds_ratio for row in terms]))
        )
        assert np.abs(design.T @ (label - predicted)).max() / len(label) < 1e-9


@pytest.mark.parametrize(
    "flaw", ["empty", "one class", "constant", "collinear", "separated", "touching"]
)
def test_odds_ratios_are_null_without_a_unique_finite_fit(spark, flaw):
    rng, borrowers = random.Random(5), []
    for _ in range(0 if flaw == "empty" else 80):
        row, defaulted = (
            make_random_profile(rng),
            rng.random() < 0.4 and flaw != "one class",
        )
        if flaw in ("constant", "collinear"):
            row["dti_ratio"] = 0.1 if flaw == "constant" else row["ltv_ratio"] / 3
        if flaw == "touching":
            row["credit_score"] = rng.choice([600, 650, 700])
        if flaw in ("separated", "touching") and row["credit_score"] != 650:
            defaulted = row["credit_score"] < 650
        borrowers.append((row, defaulted))

    fitted = compute_odds_ratios(*make_funded_loan_tables(spark, borrowers)).collect()

    assert [row[2:] for row in fitted] == [(len(borrowers), None)] * 8


def test_default_model_is_calibrated_and_beats_credit_score_baseline(
    spark, large_data, output_dir
):
    scored = modelling.default_risk_scores(spark, large_data, output_dir).toPandas()
    train = scored[scored.role == "train"]
    test = scored[scored.role == "test"]
    rows = load_application_outcomes(large_data)
    application_dates = pd.to_datetime(
        rows.application_date, format="%Y-%m-%d", errors="coerce"
    )
    held_out = rows[rows.funded & ~(application_dates < "2024-01-01")]
    model_auc = compute_roc_auc(test.default_probability, test.defaulted.astype(bool))
    score_auc = compute_roc_auc(
        -held_out.credit_score.fillna(-np.inf), held_out.defaulted
    )

    assert sorted(scored.application_id) == sorted(rows.application_id)
    assert sorted(test.application_id) == sorted(held_out.application_id)
    assert scored.defaulted.isna().eq(scored.role == "unfunded").all()
    assert train.default_probability.mean() == pytest.approx(
        train.defaulted.mean(), abs=1e-6
    )
    assert model_auc > score_auc + 0.02
    quality = index_by_key(
        StoredTable(spark, output_dir, "default_risk_quality").read(), "ranking"
    )
    assert quality["model"].auc == pytest.approx(model_auc)
    assert quality["credit_score_alone"].auc == pytest.approx(score_auc)


def test_default_model_has_no_label_leakage_from_held_out_loans(
    spark, medium_data, tmp_path
):
    applications = read_table_rows(medium_data, "applications")
    pre_cutoff_ids = {
        row["application_id"]
        for row in applications
        if (row["application_date"] or "") < "2024"
    }
    loans = [
        row if row["application_id"] in pre_cutoff_ids else row | {"status": "Default"}
        for row in read_table_rows(medium_data, "loan_performance")
    ]
    modified_dir = append_input_files(
        tmp_path, applications=applications[::-1], loan_performance=loans
    )

    before, after = (
        records(modelling.default_risk_scores(spark, data_dir).drop("defaulted"))
        for data_dir in (medium_data, modified_dir)
    )

    assert_same_rows(after, before)


@pytest.mark.parametrize("size", [0, 5, 200])
def test_default_model_scores_every_edge_case_application(spark, tmp_path, size):
    data_dir = write_edge_case_tables(tmp_path, size, seed=6)
    scored = modelling.default_risk_scores(spark, data_dir).collect()
    assert len(scored) == len(read_table_rows(data_dir, "applications"))
    assert all(0 < row.default_probability < 1 for row in scored)


@pytest.mark.parametrize(
    ("scores", "default_share"), [(12, 0.3), (12, 0.0), (9, 0.5), (5, 0.2), (4, 0.2)]
)
def test_tier_cutoffs_match_brute_force_search(spark, scores, default_share):
    rng = random.Random(scores)
    loans = [
        (
            600 + min(rng.randrange(scores), rng.randrange(scores)),
            rng.random() < default_share,
        )
        for _ in range(100)
    ] + [(600 + scores - 1, False)] * 3
    best = None
    for cutoffs in combinations(sorted({score for score, _ in loans})[1:], 4):
        bounds = pairwise([0, *cutoffs, 999])
        bands = [[row for row in loans if low <= row[0] < high] for low, high in bounds]
        band_stats = [
            (
                min(band)[0],
                max(band)[0],
                len(band),
                sum(defaulted for _, defaulted in band),
            )
            for band in bands
        ]
        impurity = sum(
            Fraction(defaults * (size - defaults), size)
            for *_, size, defaults in band_stats
        )
        if min(map(len, bands)) * 20 >= len(loans) and (
            best is None or impurity < best[0]
        ):
            best = impurity, band_stats[::-1]
    borrowers = [
        ({"credit_score": score}, defaulted)
        for score, defaulted in [*loans, (999, True), (None, True)]
    ]

    learned = learned_tier_cutoffs(*make_funded_loan_tables(spark, borrowers)).collect()

    assert [row[1:5] for row in learned] == (best[1] if best else [])


def assert_least_squares(spark, data_dir):
    rows = pd.DataFrame(read_table_rows(data_dir, "applications")).dropna(
        subset="interest_rate"
    )
    rows = rows.query(
        f"{VALID_RANGE_FILTER} and term_months > 0 and decision == 'Approved'"
    )
    design = (
        rows[["credit_score", "ltv_ratio", "term_months"]].assign(one=1).to_numpy(float)
    )
    expected = rows[["application_id", "interest_rate"]].assign(
        expected_rate=design @ np.linalg.lstsq(design, rows.interest_rate)[0]
    )
    error = (expected.interest_rate - expected.expected_rate).abs()
    expected["unusual"] = error > max(0.01, 3 * np.sqrt((error**2).mean()))

    actual = records(modelling.rate_model_outliers(spark, data_dir))
    assert_same_rows(actual, expected.to_dict("records"), tolerance=1e-9)
    return actual


def test_expected_rates_match_least_squares_fit(spark, medium_data):
    assert any(row["unusual"] for row in assert_least_squares(spark, medium_data))


@pytest.mark.parametrize("size", [1, 2, 30])
def test_rate_model_handles_constant_and_collinear_predictors(spark, tmp_path, size):
    rows = [
        application(
            i, credit_score=600 + i, ltv_ratio=1 - i / 100, interest_rate=9 - i / 7
        )
        for i in range(size)
    ]
    assert_least_squares(spark, append_input_files(tmp_path, applications=rows))


def test_rate_model_is_empty_for_empty_input(spark, tmp_path):
    assert modelling.rate_model_outliers(
        spark, append_input_files(tmp_path, applications=[])
    ).isEmpty()


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def find_min_clustering_error(points):
    rng, errors = np.random.default_rng(7), []
    for _ in range(20):
        centroids = rng.choice(np.unique(points, axis=0), 5, replace=False)
        for _ in range(50):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        errors.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(errors)


@pytest.mark.parametrize("source", ["small", "medium", "awkward"])
def test_segments_converge_to_near_optimal_clustering(
    spark, request, tmp_path, output_dir, source
):
    if source == "awkward":
        data_dir = write_edge_case_tables(tmp_path, 300, seed=8)
    else:
        data_dir = request.getfixturevalue(f"{source}_data")

    rows = modelling.borrower_segments(spark, data_dir, output_dir).toPandas()

    points = rows[PROFILE_COLUMNS] / rows[PROFILE_COLUMNS].std(ddof=0)
    centroids = points.groupby(rows.segment).mean()
    distances = squared_distances(points.to_numpy(), centroids.to_numpy())
    assert len(rows) == len(
        load_application_outcomes(data_dir).query(
            f"{VALID_RANGE_FILTER} and 0 < dti_ratio <= 3"
        )
    )
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.credit_score.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) + 1 == rows.segment).mean() >= 0.99
    assert distances[
        rows.index, rows.segment - 1
    ].sum() <= 1.03 * find_min_clustering_error(points.to_numpy())
    profiles = StoredTable(spark, output_dir, "segment_profiles").read().collect()
    assert dict(row[:2] for row in profiles) == rows.segment.value_counts().to_dict()


def test_segments_do_not_depend_on_partitioning(spark, medium_data):
    applications = read_table(spark, medium_data, "applications")
    repartitioned = segment_borrowers(applications.repartition(11))
    assert sorted(repartitioned.collect()) == sorted(
        segment_borrowers(applications).collect()
    )


@pytest.mark.parametrize("distinct", [0, 1, 3, 5, 6])
def test_near_duplicate_applicants_populate_as_many_segments_as_possible(
    spark, distinct
):
    ratios = [3.0, *(0.3 + step / 10_000 for step in range(5))][:distinct]
    rows = [application(i, ltv_ratio=ratio) for i, ratio in enumerate(ratios * 3)]
    segmented = segment_borrowers(make_input_df(spark, "applications", rows)).collect()
    assert {row.segment for row in segmented} == set(range(1, min(distinct, 5) + 1))
    assert len({(row.ltv_ratio, row.segment) for row in segmented}) == distinct


@pytest.mark.parametrize("freak_day", [None, "2022-11-05", "2023-06-01", "2024-03-09"])
def test_forecast_beats_seasonal_naive_baseline_on_held_out_months(
    spark, large_data, freak_day
):
    outlier = order("x", country="Norquell", order_date=freak_day, revenue=1e7)
    orders = read_table(spark, large_data, "bike_orders").union(
        make_input_df(spark, "bike_orders", [outlier])
    )
    rows = country_revenue_forecast(orders).toPandas()
    errors = (
        rows[["forecast_revenue", "baseline_revenue"]]
        .sub(rows.actual_revenue, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_revenue < 0.8 * errors.baseline_revenue


def test_forecast_uses_only_earlier_months(spark):
    def make_monthly_orders(country, months, revenue_fn):
        dates = {
            month: f"{2022 + month // 12}-{month % 12 + 1:02}-09" for month in months
        }
        return [
            order(
                "x", country=country, order_date=dates[month], revenue=revenue_fn(month)
            )
            for month in dates
        ]

    rows = [
        *make_monthly_orders(
            "Growing", range(26), lambda month: (10 + month % 12) * 1.5 ** (month // 12)
        ),
        *make_monthly_orders("Growing", [26, 28], lambda month: 1e6),
        *make_monthly_orders("Young", range(3, 29), float),
        *make_monthly_orders(None, range(40), float),
        order("x", country="Growing", order_date="2030-02-30"),
        order("x", country="Growing", order_date="2030-01-01", revenue=None),
    ]

    assert sorted(
        country_revenue_forecast(make_input_df(spark, "bike_orders", rows)).collect()
    ) == [
        ("Growing", "2024-03", 1e6, 18.0, pytest.approx(27.0)),
        ("Growing", "2024-04", 0.0, 19.5, pytest.approx(29.25)),
        ("Growing", "2024-05", 1e6, 21.0, pytest.approx(31.5)),
    ]


def test_forecast_is_empty_for_empty_input(spark):
    assert country_revenue_forecast(make_input_df(spark, "bike_orders", [])).isEmpty()


@pytest.mark.parametrize(
    ("job", "limit"),
    [
        (modelling.default_risk_scores, "logistic.MAX_PASSES"),
        (modelling.borrower_segments, "segments._MAX_STEPS"),
    ],
)
def test_fit_raises_when_iteration_limit_is_reached(
    spark, small_data, monkeypatch, job, limit
):
    monkeypatch.setattr(f"lendwheel.models.{limit}", 0)
    with pytest.raises(ArithmeticError, match="after 0"):
        job(spark, small_data)
