"""Builders of small auction tables for unit tests (all values made up for the tests)."""

from datetime import datetime

from gavel.schema import AUCTION_FIELDS, AUCTION_SCHEMA

DEFAULTS = {
    "auction_vehicle_id": 1,
    "lister_user_id": 10,
    "auction_lister_id": 10,
    "vehicle_vin": "VINCODE001",
    "auction_start_time": datetime(2021, 3, 1, 10, 0),
    "auction_end_time": datetime(2021, 3, 1, 11, 0),
    "auction_floor_price": 1000.0,
    "auction_high_bid": 900.0,
    "auction_ending_amount": 900.0,
    "auction_sale_amount": None,
    "auction_is_gross_sold": False,
    "auction_is_private": False,
    "auction_is_bid_sale": False,
    "auction_is_no_reserve": False,
    "auction_is_green_light": True,
    "auction_is_yellow_light": False,
    "auction_is_blue_light": False,
    "auction_red_light_changed_to_green_in_past": False,
    "auction_bid_count": 3,
    "auction_view_count": 10,
    "auction_distinct_bidding_users_count": 2,
    "auction_distinct_viewing_users_count": 5,
    "auction_odometer": 50000,
    "lister_dealer_territory": "North",
    "auction_gross_run_number": 1,
    "auction_status": "not_sold",
    "auction_private_lane": None,
    "extract_file": "auctions_2021q1.csv",
    "extracted_at": datetime(2021, 4, 3, 3, 0),
}


def auctions(spark, rows: list[dict]):
    """A DataFrame with the auction schema; missing fields take the defaults above."""
    data = []
    for i, r in enumerate(rows):
        full = {**DEFAULTS, "auction_id": str(1000 + i), **r}
        data.append(tuple(full[n] for n, _ in AUCTION_FIELDS))
    return spark.createDataFrame(data, AUCTION_SCHEMA)
