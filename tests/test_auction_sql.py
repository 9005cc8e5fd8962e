"""The auction jobs agree with independent reference SQL run in DuckDB."""

import pytest

from gavel.plans import auctions
from gavel.plans import auctions_sql as sql
from tests.conftest import assert_same_rows, duck_for

CASES = {
    "multi_file_union": (auctions.multi_file_union, sql.MULTI_FILE_UNION_SQL),
    "consolidate_extracts": (auctions.consolidate_extracts, sql.CONSOLIDATED_AUCTIONS_SQL),
    "quarantine_bad_rows": (auctions.quarantine_bad_rows, sql.QUARANTINE_BAD_ROWS_SQL),
    "extract_delivery_audit": (auctions.extract_delivery_audit, sql.EXTRACT_DELIVERY_AUDIT_SQL),
    "missing_summary": (auctions.missing_summary, sql.MISSING_SUMMARY_SQL),
    "drop_rare_missing": (auctions.drop_rare_missing, sql.DROP_RARE_MISSING_SQL),
    "filter_public": (auctions.filter_public, sql.FILTER_PUBLIC_SQL),
    "vin_frequency": (auctions.vin_frequency, sql.VIN_FREQUENCY_SQL),
    "filter_frequent_vin": (auctions.filter_frequent_vin, sql.FILTER_FREQUENT_VIN_SQL),
    "filter_ranges": (auctions.filter_ranges, sql.FILTER_RANGES_SQL),
    "filter_records": (auctions.filter_records, sql.FILTERED_RECORDS_SQL),
    "calendar_features": (auctions.calendar_features, sql.CALENDAR_FEATURES_SQL),
    "holiday_flag": (auctions.holiday_flag, sql.HOLIDAY_FLAG_SQL),
    "flag_features": (auctions.flag_features, sql.FLAG_FEATURES_SQL),
    "run_numbering": (auctions.run_numbering, sql.RUN_NUMBERING_SQL),
    "price_path_features": (auctions.price_path_features, sql.PRICE_PATH_FEATURES_SQL),
    "neighbour_auctions": (auctions.neighbour_auctions, sql.NEIGHBOUR_AUCTIONS_SQL),
    "vehicle_skew_features": (auctions.vehicle_skew_features, sql.VEHICLE_SKEW_FEATURES_SQL),
    "comparable_sales": (auctions.comparable_sales, sql.COMPARABLE_SALES_SQL),
    "known_at_start_features": (auctions.known_at_start_features, sql.KNOWN_AT_START_SQL),
    "time_to_sale": (auctions.time_to_sale, sql.TIME_TO_SALE_SQL),
    "sale_outcome_history": (auctions.sale_outcome_history, sql.SALE_OUTCOME_HISTORY_SQL),
    "elapsed_features": (auctions.elapsed_features, sql.ELAPSED_FEATURES_SQL),
    "create_features_legacy": (auctions.create_features_legacy, sql.CREATE_FEATURES_LEGACY_SQL),
    "hourly_rollup": (auctions.hourly_rollup, sql.HOURLY_ROLLUP_SQL),
    "distinct_hours": (auctions.distinct_hours, sql.DISTINCT_HOURS_SQL),
    "price_path_subsets": (auctions.price_path_subsets, sql.PRICE_PATH_SUBSETS_SQL),
    "value_counts": (auctions.value_counts, sql.VALUE_COUNTS_SQL),
    "weekly_sell_through": (auctions.weekly_sell_through, sql.WEEKLY_SELL_THROUGH_SQL),
    "relist_outcomes": (auctions.relist_outcomes, sql.RELIST_OUTCOMES_SQL),
    "vehicle_history": (auctions.vehicle_history, sql.VEHICLE_HISTORY_SQL),
    "lister_summary": (auctions.lister_summary, sql.LISTER_SUMMARY_SQL),
    "sorted_auctions": (auctions.sorted_auctions, sql.SORTED_AUCTIONS_SQL),
    "week_split": (auctions.week_split, sql.WEEK_SPLIT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small_dir, name):
    job, query = CASES[name]
    assert_same_rows(job(spark, small_dir), duck_for(small_dir), query)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, name):
    job, query = CASES[name]
    assert_same_rows(job(spark, odd_dir), duck_for(odd_dir), query)
