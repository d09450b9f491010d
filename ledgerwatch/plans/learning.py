"""Rule weights learned from how investigated cases ended.

A logistic regression of a case's outcome on its flags gives each rule the weight that its alerts
earned beside those of the other rules: two rules that flag the same accounts share it.  No
weight is negative, since an alert never speaks for an account.  The weights add up to what the weights set by hand
do, so that scores keep their scale and the risk levels their bounds.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.rules import ALL_FLAGS
from ledgerwatch.plans.scoring import with_score


def decided_cases(runs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``(account_id, confirmed, <flags>)``: decided cases with the flags of their account on their run date.

    ``runs`` are daily account scores with all flags; ``confirmed`` is 1.0 or 0.0."""
    return outcomes.filter(F.col("outcome").isin("confirmed", "cleared")).join(runs, ["account_id", "run_date"]) \
        .select("account_id", (F.col("outcome") == "confirmed").cast("double").alias("confirmed"), *ALL_FLAGS)


def learn_weights(cases: DataFrame, weights: DataFrame, penalty: float = 0.01, prior_cases: int = 100) -> DataFrame:
    """``(flag_name, weight, set_by_hand)`` for each rule: the learned weight and that in ``weights``, null without one.

    ``penalty`` holds back the weights of rules with few cases.  The weights set by hand count as much as
    ``prior_cases`` cases, so that a handful of cases changes little.  They stay while all cases have
    one outcome, or there are none, or no flag speaks for a confirmed case."""
    by_hand = dict(weights.filter(F.col("flag_name").isin(*ALL_FLAGS)).select("flag_name", "weight").collect())
    total = sum(w or 0.0 for w in by_hand.values()) or 100.0
    earned = [0.0] * len(ALL_FLAGS)
    low, high, count = cases.agg(F.min("confirmed"), F.max("confirmed"), F.count("*")).first()
    if low != high:
        flags = array_to_vector(F.array(*[F.col(f).cast("double") for f in ALL_FLAGS]))
        model = LogisticRegression(featuresCol="flags", labelCol="confirmed", regParam=penalty, standardization=False,
                                   lowerBoundsOnCoefficients=Matrices.dense(1, len(ALL_FLAGS), [0.0] * len(ALL_FLAGS)))
        earned = model.fit(cases.select("confirmed", flags.alias("flags"))).coefficients.toArray().tolist()
    share = sum(earned)
    trust = count / (count + prior_cases) if share > 0 else 0.0
    rows = [(f, trust * total * e / (share or 1.0) + (1 - trust) * (by_hand.get(f) or 0.0), by_hand.get(f))
            for f, e in zip(ALL_FLAGS, earned)]
    return cases.sparkSession.createDataFrame(rows, "flag_name string, weight double, set_by_hand double")


def ranking_quality(cases: DataFrame, weights: DataFrame) -> float:
    """How often a confirmed case scores higher than a cleared one under ``weights`` (ties count half)."""
    scored = with_score(cases, weights, ALL_FLAGS, as_bool=False).select("confirmed", "risk_score")
    return BinaryClassificationEvaluator(rawPredictionCol="risk_score", labelCol="confirmed", numBins=0).evaluate(scored)
