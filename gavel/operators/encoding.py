"""Categorical and numeric encodings of model inputs, in long (sparse) form.

Indicator outputs are one row per (auction, indicator) equal to 1, so a
column with many levels (vehicle codes) never widens the table.  Level
statistics (smallest level, training mean and deviation) are single-row
aggregates collected to the driver: one value per encoded column,
independent of the row count.
"""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.functions.columns import clean_double


def _level_text(c: Column) -> Column:
    return c.cast("string")


def _smallest_levels(df: DataFrame, columns: list[str]) -> dict:
    row = df.agg(*[F.min(c).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def _indicator_rows(df: DataFrame, terms: list[Column]) -> DataFrame:
    exploded = df.select("auction_id", F.explode(F.array(*terms)).alias("indicator"))
    return exploded.filter(F.col("indicator").isNotNull())


def dummies_drop_first(df: DataFrame, columns: list[str]) -> DataFrame:
    """(auction_id, indicator) for each non-null value, except each column's smallest level.

    Indicator names are ``column + '_' + level``; the smallest level uses the
    column's own order (numeric for numbers, code point for text).
    """
    smallest = _smallest_levels(df, columns)
    terms = [F.when(F.col(c).isNotNull() & (F.col(c) != F.lit(smallest[c])),
                    F.concat(F.lit(c + "_"), _level_text(F.col(c)))) for c in columns]
    return _indicator_rows(df, terms)


def dummies_reference_level(df: DataFrame, columns: list[str], dropcol: list[str] | None = None) -> DataFrame:
    """Indicators with named reference indicators dropped instead of each smallest level.

    With an empty ``dropcol`` this is :func:`dummies_drop_first`.
    """
    if not dropcol:
        return dummies_drop_first(df, columns)
    terms = [F.when(F.col(c).isNotNull(), F.concat(F.lit(c + "_"), _level_text(F.col(c)))) for c in columns]
    return _indicator_rows(df, terms).filter(~F.col("indicator").isin(list(dropcol)))


# Integer columns the older model matrix treats as categories.
LEGACY_DECLARED_CATEGORIES = ["auction_gross_run_number_calc", "week_num_cat"]


def preprocess_legacy(df: DataFrame, cat_controls: list[str], num_controls: list[str]) -> DataFrame:
    """The older model matrix in long form: (auction_id, feature, value).

    Text columns and the declared categories become drop-first indicators
    (value 1.0, rows only where 1); other categorical columns and all
    numeric ones pass through as DOUBLE, one row per auction, nulls kept.
    """
    types = dict(df.dtypes)
    encoded = [c for c in cat_controls if types[c] == "string" or c in LEGACY_DECLARED_CATEGORIES]
    passed = [c for c in cat_controls if c not in encoded] + [c for c in num_controls if c not in cat_controls]
    indicators = dummies_drop_first(df, encoded).select(
        "auction_id", F.col("indicator").alias("feature"), F.lit(1.0).alias("value"))
    values = df.select("auction_id", *[F.col(c).cast("double").alias(c) for c in passed]).unpivot(
        "auction_id", passed, "feature", "value")
    return indicators.unionByName(values)


def training_moments(df: DataFrame, columns: list[str], train: Column) -> dict[str, tuple]:
    """Mean and population standard deviation of each column on training rows (NaN skipped)."""
    rows = df.filter(train)
    aggs = []
    for c in columns:
        x = clean_double(F.col(c).cast("double"))
        aggs += [F.avg(x).alias(f"{c}__mean"), F.stddev_pop(x).alias(f"{c}__sd")]
    row = rows.agg(*aggs).first()
    return {c: (row[f"{c}__mean"], row[f"{c}__sd"]) for c in columns}


def standardised(c: str, mean: float | None, sd: float | None) -> Column:
    """(x - mean) / sd; 0 when sd is 0; null for a missing x or when no training value exists."""
    x = clean_double(F.col(c).cast("double"))
    if mean is None:
        return F.lit(None).cast("double")
    if sd == 0:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(mean)) / F.lit(sd)


def standard_scale(df: DataFrame, columns: list[str], w: int = 55) -> DataFrame:
    """(auction_id, column_name, z) with statistics of rows with week_num <= w."""
    moments = training_moments(df, columns, F.col("week_num") <= w)
    wide = df.select("auction_id", *[standardised(c, *moments[c]).alias(c) for c in columns])
    return wide.unpivot("auction_id", columns, "column_name", "z")


def one_hot_unknown(df: DataFrame, columns: list[str], w: int = 55) -> DataFrame:
    """(auction_id, column_name, level) for values seen on training rows (week_num <= w).

    Null is a level of its own; a value never seen in training yields no row.
    Training levels are joined with null-safe equality; the level table is
    one row per distinct value, and adaptive execution broadcasts it when
    small.
    """
    long = df.select("auction_id", "week_num",
                     *[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        ["auction_id", "week_num"], columns, "column_name", "level")
    levels = long.filter(F.col("week_num") <= w).select(
        F.col("column_name").alias("_c"), F.col("level").alias("_l")).distinct()
    joined = long.join(levels, (F.col("column_name") == F.col("_c")) & F.col("level").eqNullSafe(F.col("_l")),
                       "left_semi")
    return joined.select("auction_id", "column_name", "level")


def sparse_matrix(rows: DataFrame, encoded: list[str], passed: list[str]) -> DataFrame:
    """``rows`` with ``features``: an indicator per level of the ``encoded`` columns, then the ``passed`` ones.

    Each column's first level has no indicator, nor has null.  Vectors are
    sparse, so columns may have many levels.
    """
    types = dict(rows.dtypes)
    # Numbers are padded to sort as text; the mark keeps empty text a level like others.
    level = {c: F.concat(F.lit("="), F.col(c) if types[c] == "string" else F.lpad(F.col(c).cast("string"), 20, "0"))
             for c in encoded}
    ends = rows.agg(*[f(x).alias(f"{f.__name__}_{c}") for c, x in level.items() for f in (F.min, F.max)]).first() if encoded else {}
    varied = [c for c in encoded if ends[f"min_{c}"] != ends[f"max_{c}"]]
    data = rows.select("*", *[F.coalesce(level[c], F.lit(ends[f"min_{c}"])).alias(f"{c}__level") for c in varied],
                       *[F.col(c).cast("double").alias(f"{c}__number") for c in passed])
    if varied:
        indexer = StringIndexer(inputCols=[f"{c}__level" for c in varied], outputCols=[f"{c}__index" for c in varied],
                                stringOrderType="alphabetDesc")  # the encoder leaves out the last
        data = indexer.fit(data).transform(data)
        encoder = OneHotEncoder(inputCols=[f"{c}__index" for c in varied], outputCols=[f"{c}__flags" for c in varied])
        data = encoder.fit(data).transform(data)
    columns = [f"{c}__flags" for c in varied] + [f"{c}__number" for c in passed]
    return VectorAssembler(inputCols=columns, outputCol="features").transform(data)
