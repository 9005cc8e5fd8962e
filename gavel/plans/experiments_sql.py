"""Reference SQL (DuckDB dialect) for the fitted-coefficient jobs in :mod:`gavel.plans.experiments`.

Two predictors and an intercept have a closed-form least-squares solution
over centred sums, with alpha added to the diagonal for ridge (the
intercept is not penalised).
"""

from gavel.plans.auctions_sql import AUCTION_FEATURES_SQL


def _two_predictor_fit(alpha: float) -> str:
    return f"""
WITH f AS ({AUCTION_FEATURES_SQL}),
d AS (SELECT auction_ending_amount AS y, auction_floor_price AS x1, CAST(auction_odometer AS DOUBLE) AS x2
      FROM f WHERE week_num <= 55 AND auction_ending_amount IS NOT NULL AND NOT isnan(auction_ending_amount)
        AND auction_floor_price IS NOT NULL AND NOT isnan(auction_floor_price) AND auction_odometer IS NOT NULL),
m AS (SELECT avg(y) AS my, avg(x1) AS m1, avg(x2) AS m2 FROM d),
s AS (SELECT sum((x1 - m1) * (x1 - m1)) + {alpha} AS s11, sum((x2 - m2) * (x2 - m2)) + {alpha} AS s22,
             sum((x1 - m1) * (x2 - m2)) AS s12, sum((x1 - m1) * (y - my)) AS s1y,
             sum((x2 - m2) * (y - my)) AS s2y, any_value(my) AS my, any_value(m1) AS m1, any_value(m2) AS m2
      FROM d, m),
b AS (SELECT (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b1,
             (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS b2, my, m1, m2 FROM s)
SELECT 'const' AS term, my - b1 * m1 - b2 * m2 AS coef FROM b
UNION ALL SELECT 'auction_floor_price', b1 FROM b
UNION ALL SELECT 'auction_odometer', b2 FROM b"""


LINREG_FIT_SQL = _two_predictor_fit(0.0)
RIDGE_FIT_SQL = _two_predictor_fit(1.0)
