"""Predicting days from creation to completion for open orders.

Completion times are dominated by noise around a typical value, so the model
is a validated choice among robust median predictors rather than a fitted
regression: the global median, the median per product type as stored, and
the median per normalised product type (case and surrounding blanks folded,
so the variants of one category pool their history). A hash-chosen part of
the training rows picks the predictor with the lowest mean absolute error,
which is then refitted on all training rows. Every step is an aggregation
with partial (map-side) percentile buffers, so training scales with the
fact table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomhouse.functions import days_between, is_done
from loomhouse.plans.report import star
from loomhouse.sources.store import materialize
from loomhouse.sources.tables import Tables

# Training rows whose order-id hash falls in this residue class validate the
# choice of predictor.
VALIDATION_MODULUS = 5

PREDICTORS: dict[str, Callable[[], Column] | None] = {
    "global": None,
    "type": lambda: F.col("product_type"),
    "normalised_type": lambda: F.lower(F.trim(F.col("product_type"))),
}


def _group(name: str) -> Column | None:
    make = PREDICTORS[name]
    return None if make is None else make()


def training_rows(enriched: DataFrame) -> DataFrame:
    """Done facts with both dates, labelled with their completion days."""
    days = days_between("order_completion_date", "order_created_date")
    return enriched.where(is_done() & days.isNotNull()).withColumn("days", days.cast("double"))


class MedianModel:
    """Median completion days per group, with the global median as fallback."""

    def __init__(self, group: Column | None, medians: DataFrame | None, overall: Column):
        self.group = group
        self.medians = medians
        self.overall = overall

    @classmethod
    def fit(cls, rows: DataFrame, group: Column | None) -> MedianModel:
        overall = rows.agg(F.percentile("days", F.lit(0.5))).scalar()
        medians = None
        if group is not None:
            medians = (rows.groupBy(group.alias("_g"))
                       .agg(F.percentile("days", F.lit(0.5)).alias("_median")))
        return cls(group, medians, overall)

    def predict(self, df: DataFrame) -> DataFrame:
        out = df
        if self.group is None:
            pred = self.overall
        else:
            # Null-safe: a NULL type is a group of its own, as in the baseline.
            out = out.withColumn("_g", self.group)
            out = out.join(self.medians, out["_g"].eqNullSafe(self.medians["_g"]), "left") \
                .drop(self.medians["_g"]).drop("_g")
            pred = F.coalesce(F.col("_median"), self.overall)
        return (out.withColumn("predicted_days", F.greatest(pred, F.lit(0.0)).cast("double"))
                .drop("_median"))


def mean_absolute_error(predicted: DataFrame) -> DataFrame:
    return predicted.agg(F.avg(F.abs(F.col("predicted_days") - F.col("days"))).alias("mae"))


def choose_predictor(rows: DataFrame) -> str:
    """Name of the predictor with the lowest validation error (one small
    aggregate per candidate is brought to the driver)."""
    held = F.pmod(F.xxhash64("order_id"), F.lit(VALIDATION_MODULUS)) == 0
    fit_rows, check_rows = rows.where(~held), rows.where(held)
    scores = {}
    for name in PREDICTORS:
        mae = mean_absolute_error(MedianModel.fit(fit_rows, _group(name)).predict(check_rows)).first()["mae"]
        scores[name] = float("inf") if mae is None else mae
    return min(scores, key=lambda n: (scores[n], list(PREDICTORS).index(n)))


def fit(rows: DataFrame) -> MedianModel:
    return MedianModel.fit(rows, _group(choose_predictor(rows)))


def completion_days_model(t: Tables) -> DataFrame:
    """Predicted completion days for every star-joined fact not 'done'."""
    # Every predictor reads the joined facts again, so the few columns they need are written once.
    enriched = materialize(star(t["f_orders"], t["d_craftsmans"], t["d_customers"], t["d_products"])
                           .select("order_id", "product_type", "order_status", "order_created_date", "order_completion_date"),
                           "completion-days")
    model = fit(training_rows(enriched))
    open_orders = enriched.where(~F.coalesce(is_done(), F.lit(False)))
    return model.predict(open_orders).select("order_id", "predicted_days")


def completion_days_model_job(spark: SparkSession, base: str) -> DataFrame:
    """Train on the warehouse under ``base`` and predict its open orders."""
    return completion_days_model(Tables.at(spark, base))
