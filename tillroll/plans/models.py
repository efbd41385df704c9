"""Predictive models: visit purchase propensity and subscriber churn.

Features are built with DataFrame aggregations and windows; the models are
Spark ML logistic regressions, trained with distributed gradient
aggregation.  Rows are split into training and holdout sets by a hash of
their key, so the split is the same on every run and needs no shuffle.
Every scored row carries ``holdout`` so accuracy can be measured on rows
the model never saw.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.customers import attach_intervals
from tillroll.plans import subs, web
from tillroll.sources import Tables

HOLDOUT_BUCKETS = 5          # one bucket in five is held out
EARLY_EVENTS = 3             # a visit's first three events feed its features
CHURN_HORIZON_DAYS = 90


def _holdout(key: str) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(HOLDOUT_BUCKETS)) == 0


def _fit_and_score(rows: DataFrame, features: list[str], label: str, train_filter: F.Column) -> DataFrame:
    assembler = VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="keep")
    model = LogisticRegression(featuresCol="_features", labelCol=label, maxIter=50, regParam=0.01)
    fitted = Pipeline(stages=[assembler, model]).fit(rows.filter(train_filter))
    scored = fitted.transform(rows)
    return scored.withColumn("score", vector_to_array("probability")[1]).drop("_features", "rawPrediction",
                                                                              "probability", "prediction")


def visit_features(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per visit: early-event counters, start hour, campaign exposure and the purchase label."""
    early = F.col("sequence_number") <= EARLY_EVENTS
    kind = F.col("event_type")
    per = events.groupBy("visit_id").agg(
        F.min("event_time").alias("visit_start"),
        F.count_if(early & (kind == web.VIEW)).cast("double").alias("early_views"),
        F.count_if(early & (kind == web.CART)).cast("double").alias("early_cart_adds"),
        F.count_if(early & (kind == web.IMPRESSION)).cast("double").alias("early_impressions"),
        F.count_if(early & (kind == web.CLICK)).cast("double").alias("early_clicks"),
        F.count_distinct(F.when(early, F.col("page_id"))).cast("double").alias("early_pages"),
        F.bool_or(kind == web.PURCHASE).cast("double").alias("purchased"))
    with_campaign = attach_intervals(per, "visit_start", campaigns, "start_date", "end_date", ["campaign_name"])
    exposure = (with_campaign.groupBy("visit_id")
                .agg(F.count("campaign_name").cast("double").alias("campaigns_in_force")))
    return (per.join(exposure, "visit_id")
            .withColumn("start_hour", F.hour("visit_start").cast("double"))
            .withColumn("weekend", (F.dayofweek("visit_start").isin(1, 7)).cast("double")))


VISIT_FEATURES = ["early_views", "early_cart_adds", "early_impressions", "early_clicks", "early_pages",
                  "campaigns_in_force", "start_hour", "weekend"]


def purchase_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Train a purchase model on visits' early events and campaign exposure; score every visit.

    Returns ``visit_id, purchased, score, holdout``.
    """
    t = Tables(spark, root)
    rows = visit_features(t.clickstream, t.campaigns).withColumn("holdout", _holdout("visit_id"))
    scored = _fit_and_score(rows, VISIT_FEATURES, "purchased", ~F.col("holdout"))
    return scored.select("visit_id", F.col("purchased").cast("int").alias("purchased"), "score", "holdout")


def plan_features(changes: DataFrame) -> DataFrame:
    """One row per plan change with its history features and the churn-within-horizon label.

    ``observed`` marks rows old enough for the horizon to have passed
    before the last date in the log, so their label is known.
    """
    seq = subs._sequenced(changes.select(*subs.COLUMNS).distinct())
    w = Window.partitionBy("customer_id").orderBy(*subs.ORDER)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_date = seq.agg(F.max("start_date").alias("_last_date"))
    next_plan = F.lead("plan_id").over(w)
    rows = (seq.withColumn("_next_plan", next_plan)
            .withColumn("_joined", F.min("start_date").over(upto))
            .withColumn("_upgrades", F.sum((F.col("plan_id") > F.coalesce("prev_plan", F.lit(0))).cast("int")).over(upto))
            .crossJoin(F.broadcast(last_date)))
    churned = F.coalesce((F.col("_next_plan") == subs.CHURN)
                         & (F.datediff("next_start", "start_date") <= CHURN_HORIZON_DAYS), F.lit(False))
    return rows.select(
        "customer_id", "plan_id", "start_date", "next_start", "_next_plan",
        *[(F.col("plan_id") == p).cast("double").alias(f"plan_{p}") for p in (0, 1, 2, 3)],
        F.col("step").cast("double").alias("step"),
        F.datediff("start_date", "_joined").cast("double").alias("days_since_join"),
        F.col("_upgrades").cast("double").alias("upgrades"),
        F.coalesce(F.col("prev_plan"), F.lit(-1)).cast("double").alias("previous_plan"),
        F.dayofmonth("start_date").cast("double").alias("day_of_month"),
        churned.cast("double").alias("churned"),
        (F.datediff("_last_date", "start_date") >= CHURN_HORIZON_DAYS).alias("observed"))


PLAN_FEATURES = ["plan_0", "plan_1", "plan_2", "plan_3", "step", "days_since_join", "upgrades",
                 "previous_plan", "day_of_month"]


def churn_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Learn churn within 90 days of a plan change; score every active subscriber's current plan.

    Training uses changes whose horizon has passed (holdout customers
    excluded).  Returns one row per customer whose latest row is not churn:
    ``customer_id, plan_id, plan_name, start_date, churn_score, holdout``.
    """
    rows = plan_features(subs._changes(Tables(spark, root))).filter(F.col("plan_id") != subs.CHURN) \
        .withColumn("holdout", _holdout("customer_id"))
    scored = _fit_and_score(rows, PLAN_FEATURES, "churned", F.col("observed") & ~F.col("holdout"))
    active = scored.filter(F.col("next_start").isNull())
    return active.select("customer_id", "plan_id", subs.plan_name().alias("plan_name"), "start_date",
                         F.col("score").alias("churn_score"), "holdout")


def churn_holdout_rows(spark: SparkSession, root: str) -> DataFrame:
    """Observed holdout plan changes with their label and score, for measuring accuracy."""
    rows = plan_features(subs._changes(Tables(spark, root))).filter(F.col("plan_id") != subs.CHURN) \
        .withColumn("holdout", _holdout("customer_id"))
    scored = _fit_and_score(rows, PLAN_FEATURES, "churned", F.col("observed") & ~F.col("holdout"))
    return scored.filter(F.col("observed") & F.col("holdout")).select("customer_id", "churned", "score")
