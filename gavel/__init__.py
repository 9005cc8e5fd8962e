"""gavel: Spark-native analytics for repeat vehicle auctions.

The library loads and consolidates auction extracts, checks data quality,
derives calendar and price-path features with Spark windows, rolls activity
up per hour and week, encodes model inputs, trains and scores MLlib models on
week-based splits, and builds regression tables.  Every operator is a
function from DataFrame to DataFrame; jobs in :mod:`gavel.plans` read the
source tables from a folder and compose the operators.
"""

__version__ = "0.1.0"
