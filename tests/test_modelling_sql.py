"""Configuration, results, prediction and encoding jobs agree with reference SQL in DuckDB."""

import pytest

from gavel.plans import modelling
from gavel.plans import modelling_sql as sql
from tests.conftest import assert_same_rows, duck_for

CASES = {
    "project_model_columns": (modelling.project_model_columns, sql.PROJECT_MODEL_COLUMNS_SQL),
    "key_overlap": (modelling.key_overlap, sql.KEY_OVERLAP_SQL),
    "null_counts": (modelling.null_counts, sql.NULL_COUNTS_SQL),
    "best_per_group": (modelling.best_per_group, sql.BEST_PER_GROUP_SQL),
    "latest_results": (modelling.latest_results, sql.LATEST_RESULTS_SQL),
    "semi_join_keys": (modelling.semi_join_keys, sql.SEMI_JOIN_KEYS_SQL),
    "combine_predictions": (modelling.combine_predictions, sql.COMBINE_PREDICTIONS_SQL),
    "prediction_coverage": (modelling.prediction_coverage, sql.PREDICTION_COVERAGE_SQL),
    "regression_metrics": (modelling.regression_metrics, sql.REGRESSION_METRICS_SQL),
    "binary_metrics": (modelling.binary_metrics, sql.BINARY_METRICS_SQL),
    "dummies_drop_first": (modelling.dummies_drop_first, sql.DUMMIES_DROP_FIRST_SQL),
    "dummies_reference_level": (modelling.dummies_reference_level, sql.DUMMIES_REFERENCE_LEVEL_SQL),
    "standard_scale": (modelling.standard_scale, sql.STANDARD_SCALE_SQL),
    "one_hot_unknown": (modelling.one_hot_unknown, sql.ONE_HOT_UNKNOWN_SQL),
    "walk_forward_folds": (modelling.walk_forward_folds, sql.WALK_FORWARD_FOLDS_SQL),
    "feature_table_job": (modelling.feature_table_job, sql.FEATURE_TABLE_JOB_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small_dir, name):
    job, query = CASES[name]
    assert_same_rows(job(spark, small_dir), duck_for(small_dir), query)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, name):
    job, query = CASES[name]
    assert_same_rows(job(spark, odd_dir), duck_for(odd_dir), query)
