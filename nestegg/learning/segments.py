"""Cluster savers into behavioural segments."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, log1p

from nestegg.functions.money import (
    FOREIGN_CURRENCIES,
    currency,
    is_not_deleted,
    naira_value,
    side,
    sum_or_zero,
)
from nestegg.models.staging import get_plan_owners
from nestegg.operators.frames import create_literal_df, alias_columns, all_not_null
from nestegg.session import materialize, run_concurrently
from nestegg.tables import Table
from nestegg.warehouse import Warehouse

FEATURES = ("activity", "value", "sell_share", "foreign_share")
# K-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost model.
KMEANS_RUNS = 3

SEGMENT_CENTRES = Table(
    "saver_segment_centres",
    {
        "segment": "int",
        "feature": "string",
        "scaled_centre": "double",
        "mean": "double",
        "deviation": "double",
    },
    key=("segment", "feature"),
)


def saver_behaviour(transactions: DataFrame, plans: DataFrame) -> DataFrame:
    """Return each saver's log transaction count, log naira value, sell share and foreign currency share."""
    by_plan = (
        transactions.filter(is_not_deleted())
        .groupBy("plan_id")
        .agg(
            *alias_columns(made=count("*"), moved=F.sum(F.abs(naira_value()))),
            *alias_columns(
                sells=count_if(side() == "sell"),
                foreign=count_if(currency().isin(*FOREIGN_CURRENCIES)),
            ),
        )
    )
    txn_count = F.sum("made")
    return (
        by_plan.join(get_plan_owners(plans).filter(all_not_null("user_id")), "plan_id")
        .groupBy("user_id")
        .agg(
            *alias_columns(
                activity=log1p(txn_count), value=log1p(sum_or_zero("moved"))
            ),
            *alias_columns(
                sell_share=F.sum("sells") / txn_count,
                foreign_share=F.sum("foreign") / txn_count,
            ),
        )
    )


def segment_savers(
    warehouse: Warehouse, features_df: DataFrame, n_segments: int = 5
) -> DataFrame:
    """Assign each saver a ``segment`` by k-means on standardised features; save the centres and scaler statistics."""
    savers = materialize(features_df, "saver-behaviour")
    if savers.isEmpty():
        warehouse.replace(
            SEGMENT_CENTRES,
            create_literal_df(warehouse.spark, SEGMENT_CENTRES.columns, []),
        )
        return savers.withColumn("segment", lit(0))
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="unscaled").transform(
        savers
    )
    scaler = StandardScaler(
        inputCol="unscaled", outputCol="features", withMean=True
    ).fit(assembled_df)
    scaled_df = scaler.transform(assembled_df)
    estimators = (
        KMeans(k=n_segments, seed=seed, predictionCol="segment")
        for seed in range(KMEANS_RUNS)
    )
    models = run_concurrently(
        warehouse.spark,
        *(partial(estimator.fit, scaled_df) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centres = [
        (segment, *feature_stats)
        for segment, centre in enumerate(best_model.clusterCenters())
        for feature_stats in zip(
            FEATURES, centre.tolist(), scaler.mean.tolist(), scaler.std.tolist()
        )
    ]
    warehouse.replace(
        SEGMENT_CENTRES,
        create_literal_df(warehouse.spark, SEGMENT_CENTRES.columns, centres),
    )
    return best_model.transform(scaled_df).select(*savers.columns, "segment")
