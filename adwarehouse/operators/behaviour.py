"""Device behaviour: segments and automated-traffic scores."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adwarehouse.functions.payload import payload_field
from adwarehouse.schema import CLICK, CUSTOMER, DAY, DEVICE, EXPOSURE, REGISTER, SESSION, STATUS
from adwarehouse.sources.checkpoints import require_checkpoint_dir


def _stage_rows(code: str) -> F.Column:
    return F.sum((F.col(STATUS) == code).cast("int")).cast("bigint")


def device_features(log: DataFrame, customer: DataFrame) -> DataFrame:
    """Per device: activity, stage counts, conversion rates and latest demographics."""
    rows = log.where(F.col(DEVICE).isNotNull() & (F.col(DEVICE) != ""))
    act = rows.groupBy(DEVICE).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct(DAY).cast("bigint").alias("days"),
        F.count_distinct(SESSION).cast("bigint").alias("sessions"),
        _stage_rows(CUSTOMER).alias("customer_rows"),
        _stage_rows(EXPOSURE).alias("exposures"),
        _stage_rows(CLICK).alias("clicks"),
        _stage_rows(REGISTER).alias("registrations"))
    demo = (customer.where(F.col(DEVICE).isNotNull())
            .groupBy(DEVICE).agg(F.avg("age").alias("mean_age"), F.avg("gender").alias("gender_share"),
                                 F.count_distinct("idcard").cast("bigint").alias("idcards")))
    out = act.join(demo, DEVICE, "left")
    return out.select(
        "*",
        (F.col("rows") / F.col("days")).alias("rows_per_day"),
        (F.col("clicks") / F.greatest(F.col("exposures"), F.lit(1))).alias("click_rate"),
        (F.col("registrations") / F.greatest(F.col("clicks"), F.lit(1))).alias("register_rate"))


SEGMENT_INPUTS = ["l_rows", "l_days", "l_sessions", "click_rate", "register_rate", "age", "gender_share"]


def device_segments(features: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """K-means segments of devices on scaled, log-damped activity and demographics.

    Scaling, clustering and the result each go through all devices, so their
    features are computed once and stored.
    """
    f = features.select(
        "*",
        F.log1p("rows").alias("l_rows"), F.log1p("days").alias("l_days"),
        F.log1p("sessions").alias("l_sessions"),
        F.coalesce(F.col("mean_age"), F.lit(35.0)).alias("age"),
        F.coalesce(F.col("gender_share"), F.lit(0.5)).alias("gender_share_f"),
    ).drop("gender_share").withColumnRenamed("gender_share_f", "gender_share")
    f = f.select(*[c for c in f.columns if c not in SEGMENT_INPUTS],
                 *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in SEGMENT_INPUTS])
    require_checkpoint_dir(f.sparkSession)
    f = f.checkpoint()  # not by way of a cache, which deals rows anew: the first centres depend on where rows lie
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=SEGMENT_INPUTS, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed),
    ])
    model = pipe.fit(f)
    return model.transform(f).select(
        DEVICE, F.col("segment").cast("int"), "rows", "days", "sessions", "clicks",
        "registrations", "click_rate", "register_rate", F.col("mean_age").cast("double"))


def click_delays(log: DataFrame) -> DataFrame:
    """Per session with an exposure and a later click: device and delay in milliseconds."""
    rows = log.where(F.col("ct").isNotNull() & F.col(STATUS).isin(EXPOSURE, CLICK))
    per = rows.groupBy(SESSION).agg(
        F.min(F.when(F.col(STATUS) == EXPOSURE, F.struct("ct", DEVICE))).alias("_e"),
        F.min(F.when(F.col(STATUS) == CLICK, F.col("ct"))).alias("_c"))
    return per.where(F.col("_c") >= F.col("_e.ct")).select(
        F.col("_e").getField(DEVICE).alias(DEVICE), (F.col("_c") - F.col("_e.ct")).alias("delay"))


def fraud_device_scoring(log: DataFrame, fast_click_ms: int = 1000) -> DataFrame:
    """Score in [0, 1] of how likely a device's traffic is automated.

    Signals: rows per active day, distinct ID texts on its customer rows and
    the share of its clicks that follow the exposure faster than a person
    could react. Each signal is standardised against all devices and the
    score is the logistic of their sum.
    """
    rows = log.where(F.col(DEVICE).isNotNull() & (F.col(DEVICE) != ""))
    idcard = F.when(F.col(STATUS) == CUSTOMER, payload_field("idcard"))
    act = rows.groupBy(DEVICE).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(DAY).alias("days"),
        F.count_distinct(idcard).alias("idcards"))
    clicks = (click_delays(rows).groupBy(DEVICE).agg(
        F.count(F.lit(1)).alias("timed_clicks"),
        F.avg((F.col("delay") < fast_click_ms).cast("double")).alias("fast_click_share")))
    f = act.join(clicks, DEVICE, "left").select(
        DEVICE, F.col("rows").cast("bigint"), F.col("days").cast("bigint"),
        (F.col("rows") / F.col("days")).cast("double").alias("rows_per_day"),
        F.col("idcards").cast("bigint"),
        F.coalesce("timed_clicks", F.lit(0)).cast("bigint").alias("timed_clicks"),
        F.coalesce("fast_click_share", F.lit(0.0)).cast("double").alias("fast_click_share"))
    signals = {"_a": F.log1p("rows_per_day"), "_b": F.log1p("idcards"), "_c": F.col("fast_click_share")}
    f = f.select("*", *[e.alias(n) for n, e in signals.items()])
    stats = f.agg(*[x for n in signals for x in (F.avg(n).alias(f"{n}_m"),
                                                  F.stddev_pop(n).alias(f"{n}_s"))]).first()
    z = None
    for n in signals:
        m, s = stats[f"{n}_m"] or 0.0, stats[f"{n}_s"] or 0.0
        term = (F.col(n) - F.lit(m)) / F.lit(s) if s > 0 else F.lit(0.0)
        z = term if z is None else z + term
    return f.select(DEVICE, "rows", "days", "rows_per_day", "idcards", "timed_clicks",
                    "fast_click_share", (1 / (1 + F.exp(-z))).cast("double").alias("score"))
