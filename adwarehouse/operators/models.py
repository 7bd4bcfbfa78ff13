"""Conversion models over target-customer sessions.

Each example is a session with a stage 01 row; its features come from its
earliest such row (source, channel, device class, age band, gender; NULL is
a category of its own). Sessions first seen up to a cut-off day teach how much
each category raises or lowers the odds of a conversion; later sessions are
scored by the sum.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adwarehouse.functions.bands import age_band
from adwarehouse.schema import CUSTOMER, DAY, SESSION, STATUS

FEATURES = ["sources", "channels", "device_type", "age_range", "gender"]
#: A category's conversion rate counts as much as the overall one at this number of examples.
SHRINK = 20.0


def session_examples(customer: DataFrame, log: DataFrame, outcome_stage: str) -> DataFrame:
    """One row per target-customer session: features of its earliest 01 row and the label."""
    c = customer.where(F.col(STATUS) == CUSTOMER).withColumn("age_range", age_band("age"))
    feats = F.struct(*[F.col(f).cast("string").alias(f) for f in FEATURES])
    first = c.groupBy(SESSION).agg(
        F.min_by(feats, F.struct(F.col(DAY), F.col("ct"))).alias("_f"),
        F.min(DAY).alias("first_day"))
    outcomes = (log.where(F.col(STATUS) == outcome_stage).select(SESSION).distinct()
                .withColumn("label", F.lit(True)))
    ex = first.join(outcomes, SESSION, "left").select(
        SESSION, "first_day",
        *[_category(F.col(f"_f.{f}")).alias(f) for f in FEATURES],
        F.coalesce("label", F.lit(False)).alias("label"))
    return ex


def _category(c: F.Column) -> F.Column:
    """Feature value as a category name; NULL and '' become named categories."""
    return F.when(c.isNull(), "<null>").when(c == "", "<empty>").otherwise(c)


def category_odds(train: DataFrame, shrink: float = SHRINK) -> tuple[float, dict[str, dict[str, float]]]:
    """Log odds of a conversion over all examples, and for each feature what each of its categories adds.

    One pass counts examples and conversions per category; only these counts,
    one row per category, reach the driver. A category's rate is drawn towards
    the overall one as if it had ``shrink`` more examples of that.
    """
    categories = F.explode(F.array(F.struct(F.lit("").alias("feature"), F.lit("").alias("category")),
                                   *(F.struct(F.lit(f).alias("feature"), F.col(f).alias("category")) for f in FEATURES)))
    counts = train.select("label", categories.alias("c")).groupBy("c").agg(F.count(F.lit(1)), F.count_if("label")).collect()
    total, won = next(((n, k) for c, n, k in counts if not c.feature), (0, 0))
    rate = (won + 0.5) / (total + 1)
    odds = lambda share: math.log(share / (1 - share))
    added: dict[str, dict[str, float]] = {f: {} for f in FEATURES}
    for c, n, k in counts:
        if c.feature:
            added[c.feature][c.category] = odds((k + shrink * rate) / (n + shrink)) - odds(rate)
    return odds(rate), added


def train_and_score(examples: DataFrame, train_until: str) -> DataFrame:
    """Learn from sessions first seen up to ``train_until``; score the others in [0, 1].

    Scores are plain expressions. Categories that were not learned add nothing.
    """
    base, added = category_odds(examples.where(F.col("first_day") <= train_until))
    odds = F.lit(base)
    for feature, weights in added.items():
        if weights:
            known = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair))
            odds += F.coalesce(F.try_element_at(known, F.col(feature)), F.lit(0.0))
    return examples.where(F.col("first_day") > train_until).select(SESSION, (1 / (1 + F.exp(-odds))).alias("score"), "label")


def conversion_model(customer: DataFrame, log: DataFrame, outcome_stage: str,
                     train_until: str) -> DataFrame:
    return train_and_score(session_examples(customer, log, outcome_stage), train_until)
