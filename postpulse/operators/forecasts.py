"""Score forecasts learnt from how earlier posts grew.

How much a post gains in the next hour depends on its age, its score and its
gain in the hour before. Snapshots from before a cutoff, each paired with the
same post's score one to two hours later, are sorted into classes by these
three; the median gain of a class is the forecast for its members. A class
seen too rarely leaves the forecast to a wider one: by age and score, then by
age. The classes are few whatever the amount of data, so the learnt table is
small enough to send to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators.reach import MINUTE, with_neighbours

HOUR = 60 * MINUTE
LEAST_PAIRS = 5
CLASS = ["age", "level", "speed"]


def _steps(value: Column, least: float) -> Column:
    """Two classes for each doubling of ``value``; -99 if it is unknown."""
    return F.coalesce(F.floor(2 * F.log2(F.greatest(value, F.lit(0.0)) + least)).cast("int"), F.lit(-99))


def snapshot_classes(bronze: DataFrame) -> DataFrame:
    """Each snapshot with its lowest score, its class, and as ``_next`` the
    post's first snapshot one to two hours later."""
    scored = bronze.where(F.col("score").isNotNull())
    snapshots = scored.groupBy("post_id", "fetched_at").agg(F.min("score").alias("score"), F.min("created_utc").alias("created_utc"))
    moment = F.struct(F.unix_micros("fetched_at").alias("at"), "score")
    near = with_neighbours(snapshots, {"_next": (F.min(moment), HOUR, 2 * HOUR), "_past": (F.min(moment), -HOUR, -1)})
    hours = lambda micros: micros / F.lit(float(HOUR))
    now = F.unix_micros("fetched_at")
    speed = (F.col("score") - F.col("_past.score")) / hours(now - F.col("_past.at"))
    return near.select(
        "post_id", "fetched_at", "score", "_next",
        F.least(_steps(hours(now - F.unix_micros("created_utc")), 0.25), F.lit(14)).alias("age"),
        _steps(F.col("score").cast("double"), 1.0).alias("level"),
        _steps(speed, 1.0).alias("speed"),
    )


def learn_growth(history: DataFrame) -> DataFrame:
    """Median gain of each class in ``history`` and of the wider ones, where
    nulls stand for any value."""
    pairs = snapshot_classes(history).where(F.col("_next").isNotNull())
    gain = F.median(F.col("_next.score") - F.col("score")).alias("gain")
    return pairs.rollup(*CLASS).agg(gain, F.count(F.lit(1)).alias("pairs")).where(F.col("pairs") >= LEAST_PAIRS)


def score_forecast(bronze: DataFrame, cutoff) -> DataFrame:
    """For each snapshot fetched from ``cutoff`` on: its score, the forecast
    for one hour later, and the actual score if there is one (the first
    snapshot one to two hours later). Only rows from before the cutoff teach."""
    start, fetched = F.lit(cutoff).cast("timestamp"), F.col("fetched_at")
    growth = learn_growth(bronze.where(fetched < start)).checkpoint()
    recent = snapshot_classes(bronze.where(fetched >= start - F.expr("INTERVAL 1 HOUR"))).where(fetched >= start)
    gains = []
    for width in range(len(CLASS), 0, -1):
        own, any_ = CLASS[:width], CLASS[width:]
        table = growth.dropna(subset=own)
        for c in any_:
            table = table.where(F.col(c).isNull())
        recent = recent.join(F.broadcast(table.select(*own, F.col("gain").alias(f"_gain_{width}"))), own, "left")
        gains.append(F.col(f"_gain_{width}"))
    forecast = F.col("score") + F.coalesce(*gains, F.lit(0.0))
    return recent.select("post_id", "fetched_at", "score", F.col("_next.score").alias("actual"), forecast.cast("double").alias("forecast"))
