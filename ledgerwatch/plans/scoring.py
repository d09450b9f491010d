"""Weighted risk score and level for rows and accounts.

``score = 100 * sum(weight of each flag set) / sum(all weights)``.  The weight table
is read through two scalar subqueries (the checked total and a name-to-weight map),
so scoring is a plain projection; duplicate names or a zero total fail the job
through ``raise_error`` without collecting anything to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.config import ScreenConfig

DEFAULT_LEVELS = ScreenConfig.__dataclass_fields__["risk_levels"].default


def weight_scalars(weights: DataFrame):
    """The checked total weight and the name-to-weight map, as scalar subqueries.

    The weight table is the rule catalogue (one row per rule), so folding it into one
    map is bounded by the number of rules."""
    checked = weights.agg(
        F.when(F.count("*") != F.count_distinct("flag_name"),
               F.raise_error(F.lit("weight table repeats a flag name")))
        .when(F.coalesce(F.sum("weight"), F.lit(0.0)) == 0, F.raise_error(F.lit("total rule weight is zero")))
        .otherwise(F.sum("weight")).alias("total"))
    mapping = weights.agg(F.map_from_entries(F.collect_list(F.struct("flag_name", "weight"))).alias("w"))
    return checked.scalar(), mapping.scalar()


def risk_level(score: Column, levels=DEFAULT_LEVELS) -> Column:
    out = F.lit("Low")
    for name, cut in reversed(levels):
        out = F.when(score >= cut, F.lit(name)).otherwise(out)
    return out


def with_score(df: DataFrame, weights: DataFrame, flags, as_bool: bool, levels=DEFAULT_LEVELS) -> DataFrame:
    """Add ``risk_score`` and ``risk_level`` over the flag columns ``flags`` of ``df``."""
    total, mapping = weight_scalars(weights)
    terms = [F.when(F.col(f) if as_bool else (F.col(f) == 1),
                    F.coalesce(F.try_element_at(mapping, F.lit(f)), F.lit(0.0))).otherwise(F.lit(0.0))
             for f in flags]
    weighted = terms[0]
    for t in terms[1:]:
        weighted = weighted + t
    scored = df.withColumn("risk_score", (F.lit(100.0) * weighted) / total)
    return scored.withColumn("risk_level", risk_level(F.col("risk_score"), levels))
