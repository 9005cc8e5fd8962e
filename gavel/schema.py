"""Column lists and types shared by the auction jobs."""

from pyspark.sql import types as T

# The consolidated auction table: one row per auction run, in this order.
AUCTION_FIELDS = [
    ("auction_id", T.StringType()),
    ("auction_vehicle_id", T.LongType()),
    ("lister_user_id", T.LongType()),
    ("auction_lister_id", T.LongType()),
    ("vehicle_vin", T.StringType()),
    ("auction_start_time", T.TimestampNTZType()),
    ("auction_end_time", T.TimestampNTZType()),
    ("auction_floor_price", T.DoubleType()),
    ("auction_high_bid", T.DoubleType()),
    ("auction_ending_amount", T.DoubleType()),
    ("auction_sale_amount", T.DoubleType()),
    ("auction_is_gross_sold", T.BooleanType()),
    ("auction_is_private", T.BooleanType()),
    ("auction_is_bid_sale", T.BooleanType()),
    ("auction_is_no_reserve", T.BooleanType()),
    ("auction_is_green_light", T.BooleanType()),
    ("auction_is_yellow_light", T.BooleanType()),
    ("auction_is_blue_light", T.BooleanType()),
    ("auction_red_light_changed_to_green_in_past", T.BooleanType()),
    ("auction_bid_count", T.LongType()),
    ("auction_view_count", T.LongType()),
    ("auction_distinct_bidding_users_count", T.LongType()),
    ("auction_distinct_viewing_users_count", T.LongType()),
    ("auction_odometer", T.LongType()),
    ("lister_dealer_territory", T.StringType()),
    ("auction_gross_run_number", T.IntegerType()),
    ("auction_status", T.StringType()),
    ("auction_private_lane", T.StringType()),
    ("extract_file", T.StringType()),
    ("extracted_at", T.TimestampNTZType()),
]

AUCTION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in AUCTION_FIELDS])
AUCTION_COLUMNS = [n for n, _ in AUCTION_FIELDS]

# Boolean condition flags recoded to 0/1 integers by the feature job.
CONDITION_FLAGS = [
    "auction_is_green_light",
    "auction_is_yellow_light",
    "auction_is_blue_light",
    "auction_red_light_changed_to_green_in_past",
]

# Identifier columns: numeric, but never model inputs.
ID_COLUMNS = ["auction_id", "auction_vehicle_id", "lister_user_id", "auction_lister_id"]

# The experiment results table written by the training and walk-forward jobs.
RESULTS_FIELDS = [
    ("sysdate", T.TimestampNTZType()),
    ("sample_size", T.LongType()),
    ("experiment", T.StringType()),
    ("train_time", T.DoubleType()),
    ("dv", T.StringType()),
    ("model", T.StringType()),
    ("train_test", T.StringType()),
    ("r2", T.DoubleType()),
    ("mse", T.DoubleType()),
    ("rmse", T.DoubleType()),
    ("mae", T.DoubleType()),
    ("recall", T.DoubleType()),
    ("accuracy", T.DoubleType()),
    ("balanced_acc", T.DoubleType()),
    ("precision", T.DoubleType()),
    ("confusion_matrix", T.ArrayType(T.ArrayType(T.LongType()))),
    ("log_loss", T.DoubleType()),
    ("roc_auc_score", T.DoubleType()),
    ("brier_score_loss", T.DoubleType()),
]
RESULTS_COLUMNS = [n for n, _ in RESULTS_FIELDS]
RESULT_KEY = ["experiment", "dv", "model", "train_test"]

# The older extract layout: no lister category or private lane, and times
# and odometer delivered as text.
_OLDER_TEXT = {"auction_start_time", "auction_end_time", "auction_odometer"}
OLDER_EXTRACT_SCHEMA = T.StructType([
    T.StructField(n, T.StringType() if n in _OLDER_TEXT else t, True)
    for n, t in AUCTION_FIELDS if n not in ("auction_lister_id", "auction_private_lane")
])
