"""Model configurations: which columns a model job keeps, and in what role.

A configuration table has one row per (config_name, role, column_name,
ordinal).  Names are trimmed and lower-cased before use, so a hand-edited
entry differing only in case or surrounding spaces resolves to the same
column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROLES = ["misc", "cat_controls", "num_controls", "dvs"]
CHECKED_ROLES = ["misc", "cat_controls", "num_controls"]


def _clean_name():
    return F.lower(F.regexp_replace(F.col("column_name"), r"^\s+|\s+$", ""))


def _role_rank():
    rank = F.lit(None)
    for i, role in enumerate(ROLES):
        rank = F.when(F.col("role") == role, F.lit(i)).otherwise(rank)
    return rank


def project_model_columns(model_config: DataFrame) -> DataFrame:
    """Ordered column list per configuration: (config_name, column_name, role, position).

    Columns are ordered by role (misc, cat_controls, num_controls, dvs),
    ordinal, then the name as written; a name listed twice keeps its first
    place and role, and positions run 0, 1, 2, ... over the kept names.
    """
    order = Window.partitionBy("config_name").orderBy(
        _role_rank(), F.col("ordinal"), F.col("column_name"))
    ranked = model_config.select(
        "config_name", "role", _clean_name().alias("name"),
        F.row_number().over(order).alias("_order"))
    first = ranked.groupBy("config_name", "name").agg(
        F.min_by(F.struct("_order", "role"), "_order").alias("_first"))
    position = Window.partitionBy("config_name").orderBy("_first._order")
    return first.select(
        "config_name", F.col("name").alias("column_name"), F.col("_first.role").alias("role"),
        (F.row_number().over(position) - 1).cast("int").alias("position"))


def key_overlap(model_config: DataFrame, roles: list[str] | None = None) -> DataFrame:
    """Per configuration and unordered role pair: names present in both roles."""
    roles = sorted(roles or CHECKED_ROLES)
    names = (model_config.filter(F.col("role").isin(roles))
             .select("config_name", "role", _clean_name().alias("name")).distinct())
    a, b = names.alias("a"), names.alias("b")
    shared = (a.join(b, (F.col("a.config_name") == F.col("b.config_name"))
                     & (F.col("a.name") == F.col("b.name")) & (F.col("a.role") < F.col("b.role")))
              .groupBy(F.col("a.config_name").alias("config_name"),
                       F.col("a.role").alias("role_a"), F.col("b.role").alias("role_b"))
              .agg(F.count(F.lit(1)).alias("overlap")))
    pairs = [(x, y) for i, x in enumerate(roles) for y in roles[i + 1:]]
    all_pairs = model_config.select("config_name").distinct().select(
        "config_name",
        F.explode(F.array(*[F.struct(F.lit(x).alias("role_a"), F.lit(y).alias("role_b"))
                            for x, y in pairs])).alias("_p")).select("config_name", "_p.*")
    return (all_pairs.join(shared, ["config_name", "role_a", "role_b"], "left")
            .select("config_name", "role_a", "role_b",
                    F.coalesce(F.col("overlap"), F.lit(0)).cast("bigint").alias("overlap")))


@dataclass
class ModelColumns:
    """Resolved column roles of one configuration, in position order."""

    misc: list[str]
    cat_controls: list[str]
    num_controls: list[str]
    dvs: list[str]

    @property
    def all(self) -> list[str]:
        return self.misc + self.cat_controls + self.num_controls + self.dvs


def resolve_config(model_config: DataFrame, config_name: str, check_disjoint: bool = True,
                   roles: list[str] | None = None) -> ModelColumns:
    """Column roles of one configuration, collected to the driver.

    The configuration has one row per configured column, so collecting it is
    bounded by the configuration, never by the data.  With
    ``check_disjoint`` the job fails when a name sits in two of ``roles``
    (default: all but the targets, which may serve as inputs of each other).
    """
    one = model_config.filter(F.col("config_name") == config_name)
    if check_disjoint:
        bad = key_overlap(one, roles).filter(F.col("overlap") > 0).collect()
        if bad:
            raise ValueError(f"config {config_name!r}: roles overlap: "
                             + ", ".join(f"{r.role_a}/{r.role_b}={r.overlap}" for r in bad))
    rows = project_model_columns(one).orderBy("position").collect()
    roles = {r: [x.column_name for x in rows if x.role == r] for r in ROLES}
    return ModelColumns(**roles)
