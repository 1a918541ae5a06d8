"""Weights of the Z-score's ratios learned from what happened afterwards."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.columns import altman_ratios
from fundlake.operators.common import union_all
from fundlake.operators.scoring import scores_by_snapshot
from fundlake.operators.strength import consecutive_times, value_changes
from fundlake.sources.store import materialize

RATIOS = ("a", "b", "c", "d", "e")
SCORES_DDL = "snapshot_at timestamp_ntz, symbol string, fall_risk double, alt_z double, fell boolean"
WEIGHTS_DDL = "snapshot_at timestamp_ntz, intercept double, " + ", ".join(f"{r} double" for r in RATIOS)
RANKING_DDL = "snapshot_at timestamp_ntz, companies bigint, fall_risk_auc double, alt_z_auc double"


@dataclass
class FittedScores:
    """``scores``: a company's risk of a fall at each snapshot. ``weights``: the
    intercept and weights used there. ``ranking``: how often fall_risk, and a low
    alt_z, put a company that fell before one that didn't (0.5 is chance)."""

    scores: DataFrame
    weights: DataFrame
    ranking: DataFrame


def outcomes(balance: DataFrame, income: DataFrame, equity: DataFrame) -> DataFrame:
    """Each company at each snapshot: its ratios, all finite, its score, and
    whether its market value fell up to the next one (NULL if unknown)."""
    scored = scores_by_snapshot(balance, income, equity).withColumns(altman_ratios())
    for r in RATIOS:
        scored = scored.where(F.abs(r) < float("inf"))
    moves = value_changes(equity).select("symbol", F.col("from_at").alias("snapshot_at"), (F.col("change") < 0).alias("fell"))
    times = consecutive_times(equity).select(F.col("from_at").alias("snapshot_at"), "to_at")
    df = scored.select("snapshot_at", "symbol", "alt_z", *RATIOS).join(moves, ["snapshot_at", "symbol"], "left")
    return df.join(times, "snapshot_at", "left")


def fitted_scores(balance: DataFrame, income: DataFrame, equity: DataFrame, penalty: float = 0.01) -> FittedScores:
    """At each snapshot, fit a logistic regression to the falls known by then,
    and give every company its risk of falling until the next one.

    Only outcomes complete at the snapshot are used, so later rows never change
    its scores. Snapshots before which not both outcomes were seen are left out.
    There is one model per snapshot time; each is fitted over all executors.
    """
    spark = equity.sparkSession
    vectors = VectorAssembler(inputCols=list(RATIOS), outputCol="features")
    samples = vectors.transform(materialize(outcomes(balance, income, equity), "outcomes"))
    known = samples.where(F.col("fell").isNotNull()).withColumn("label", F.col("fell").cast("double"))
    # Ratios are scaled to unit deviation; the penalty is half of it times the squared weights.
    regression = LogisticRegression(regParam=penalty, standardization=True, maxIter=1000, tol=1e-12)
    scores, weights, ranking = [], [], []
    for (at,) in samples.select("snapshot_at").distinct().orderBy("snapshot_at").collect():
        training = known.where(F.col("to_at") <= F.lit(at))
        if training.agg(F.count_distinct("fell")).first()[0] < 2:
            continue
        model = regression.fit(training)
        weights.append((at, float(model.intercept), *map(float, model.coefficients)))
        rated = model.transform(samples.where(F.col("snapshot_at") == F.lit(at)))
        rated = rated.withColumn("fall_risk", vector_to_array("probability")[1])
        scores.append(rated.select("snapshot_at", "symbol", "fall_risk", "alt_z", "fell"))
        later = rated.where(F.col("fell").isNotNull()).select(
            F.col("fell").cast("double").alias("label"), "fall_risk", (-F.col("alt_z")).alias("low_z")
        )
        if later.agg(F.count_distinct("label")).first()[0] == 2:
            aucs = [
                BinaryClassificationEvaluator(rawPredictionCol=c, numBins=0).evaluate(later) for c in ("fall_risk", "low_z")
            ]
            ranking.append((at, later.count(), *aucs))
    return FittedScores(
        union_all(scores) if scores else spark.createDataFrame([], SCORES_DDL),
        spark.createDataFrame(weights, WEIGHTS_DDL),
        spark.createDataFrame(ranking, RANKING_DDL),
    )
