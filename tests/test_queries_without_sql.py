"""Check queries with no SQL equivalent against NumPy, error bounds or held-out data."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from nightledger.datasets.sleep import (
    MEASURE_COLUMNS,
    RISK_COLUMN,
    RISK_FEATURES,
    RISK_LEVELS,
)
from nightledger.queries import models, profiles, quality, runs
from nightledger.queries.runs_sql import LOG_PARSE
from nightledger.queries.tables_sql import WITH_RESPONSES, WITH_UPDATES
from tests.brute_force import clip, reference_k_means
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def raw(data_dir) -> pd.DataFrame:
    return run_sql(f"{WITH_RESPONSES} FROM checked", data_dir).to_pandas()


@pytest.fixture
def silver(data_dir) -> pd.DataFrame:
    return run_sql(f"{WITH_RESPONSES} FROM silver", data_dir).to_pandas()


def test_approximate_percentiles_are_within_rank_error_bound(spark, data_dir, raw):
    estimates = profiles.approx_numeric_profile(spark, data_dir).collect()
    assert (
        len({(row.column_name, row.percentile) for row in estimates})
        == len(estimates)
        == 100
    )
    for name, percentile, count, estimate in estimates:
        values = raw[name].dropna()
        assert count == len(values)
        assert (values < estimate).sum() <= (percentile / 100 + 0.001) * count + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * count - 1


def test_distinct_respondent_estimates_are_within_five_percent(spark, data_dir, raw):
    month = raw["_ingested_at"].map(lambda timestamp: timestamp.date().replace(day=1))
    estimates = profiles.approx_distinct_respondents(spark, data_dir).collect()
    assert {row.month_start: row.row_count for row in estimates} == Counter(month)
    for start, _, *approx_counts in estimates:
        exact_counts = [
            raw.person_id[mask].nunique() for mask in (month == start, month <= start)
        ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_clipped_ranges_match_numpy(spark, data_dir, raw):
    expected = [(name, *clip(raw[name].to_numpy(float))) for name in MEASURE_COLUMNS]
    assert_same_rows(profiles.clipped_range_proposals(spark, data_dir), expected)


def test_review_sample_has_up_to_ten_rows_per_stratum(spark, data_dir, raw):
    reasons = raw[raw["_is_quarantined"]].set_index("row_seq")["_quarantine_reason"]
    sizes = Counter(reasons)
    sample = quality.stratified_review_sample(spark, data_dir).collect()
    assert len({row.row_seq for row in sample}) == len(sample)
    assert Counter(row.reason for row in sample) == {
        reason: min(n, 10) for reason, n in sizes.items()
    }
    for row in sample:
        assert (row.reason, row.stratum_rows) == (
            reasons[row.row_seq],
            sizes[row.reason],
        )


def test_segments_match_numpy_k_means(spark, tmp_path, data_dir, silver):
    features = list(models.SEGMENT_FEATURES)
    complete_pdf = silver.dropna(subset=features)
    initial_labels = complete_pdf[RISK_COLUMN].map(RISK_LEVELS.index).to_numpy() + 1
    labels = reference_k_means(
        complete_pdf[features].to_numpy(float), initial_labels, iterations=20
    )
    mean_cols = ["sleep_duration_hrs", "sleep_quality_score", "stress_score"]
    expected = [
        (
            segment_no,
            len(group),
            *group[mean_cols].mean(),
            (group[RISK_COLUMN] == "Severe").mean(),
        )
        for segment_no, group in complete_pdf.groupby(labels)
    ]
    assert_same_rows(
        models.sleeper_segments(spark, data_dir, output=str(tmp_path)), expected
    )
    stored_df = spark.read.parquet(str(tmp_path)).select("person_id", "segment_no")
    assert_same_rows(stored_df, list(zip(complete_pdf.person_id, labels.tolist())))


def test_principal_components_match_numpy_svd(spark, data_dir, silver):
    complete_pdf = silver[list(MEASURE_COLUMNS)].dropna()
    nonconstant_pdf = complete_pdf.loc[:, complete_pdf.nunique() > 1]
    n_rows, n_cols = nonconstant_pdf.shape
    z_scores = (nonconstant_pdf - nonconstant_pdf.mean()) / nonconstant_pdf.std()
    _, singular_values, components = np.linalg.svd(z_scores, full_matrices=False)
    expected = []
    for component_no, singular_value, component in zip(
        (1, 2, 3), singular_values, components
    ):
        eigenvalue = singular_value**2 / (n_rows - 1)
        sign = np.sign(max(component, key=abs))
        for name, loading in zip(nonconstant_pdf, component * sign):
            expected.append(
                (component_no, name, eigenvalue, eigenvalue / n_cols, loading, n_rows)
            )
    assert_same_rows(models.measure_principal_components(spark, data_dir), expected)


def test_regression_matches_numpy_least_squares(spark, data_dir, silver):
    complete_pdf = silver.dropna(subset=list(models.HABITS)).assign(intercept=1.0)
    terms = ["intercept", *models.HABITS]
    target = complete_pdf["sleep_quality_score"]
    coefficients, [ss_residual], *_ = np.linalg.lstsq(
        complete_pdf[terms].to_numpy(float), target
    )
    r_squared = 1 - ss_residual / ((target - target.mean()) ** 2).sum()
    expected = [
        (*term, r_squared, len(complete_pdf)) for term in zip(terms, coefficients)
    ]
    assert_same_rows(models.sleep_quality_regression(spark, data_dir), expected)


def test_outlier_scores_match_numpy_mahalanobis_distances(spark, data_dir, silver):
    complete_pdf = silver.set_index("person_id")[list(RISK_FEATURES)].dropna()
    z_scores = ((complete_pdf - complete_pdf.mean()) / complete_pdf.std()).to_numpy()
    leverages = (z_scores * np.linalg.pinv(z_scores, rcond=1e-10).T).sum(axis=1)
    distances = leverages * (len(complete_pdf) - 1)
    expected = [
        (person_id, d, d > 37.7) for person_id, d in zip(complete_pdf.index, distances)
    ]
    assert_same_rows(models.unusual_response_scores(spark, data_dir), expected)


def test_classifier_scores_every_valid_respondent_in_updates(spark, data_dir):
    scored_df = models.risk_level_classifier(spark, data_dir)
    expected_sql = (
        f"{WITH_UPDATES} SELECT person_id, {RISK_COLUMN} AS actual_risk FROM silver"
    )
    assert_same_rows(
        scored_df.select("person_id", "actual_risk"), run_sql(expected_sql, data_dir)
    )
    for row in scored_df.collect():
        assert row.predicted_risk in RISK_LEVELS
        assert 1 / len(RISK_LEVELS) <= row.confidence <= 1


def test_classifier_beats_majority_baseline_and_is_calibrated_on_holdout(
    spark, sample_dir
):
    [majority_class] = run_sql(
        f"{WITH_RESPONSES} SELECT mode({RISK_COLUMN}) FROM silver", sample_dir
    )[0]
    scored_pdf = models.risk_level_classifier(spark, sample_dir).toPandas()
    accuracy = (scored_pdf.predicted_risk == scored_pdf.actual_risk).mean()
    assert accuracy >= (scored_pdf.actual_risk == majority_class.as_py()).mean() + 0.15
    assert scored_pdf.confidence.mean() == pytest.approx(accuracy, abs=0.05)


def test_log_templates_cover_all_records_and_reduce_cardinality(spark, sample_dir):
    messages = run_sql(LOG_PARSE, sample_dir).to_pandas().set_index("line_id").msg
    templates_pdf = runs.log_message_templates(spark, sample_dir).toPandas()
    assert templates_pdf.template.is_unique
    assert templates_pdf.record_count.sum() == len(messages)
    assert len(templates_pdf) < messages.nunique() / 10
    assert list(templates_pdf.example) == list(messages[templates_pdf.first_line_id])
