"""Correcting forecast numbers by how far earlier ones were off."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lakehop.operators.joins import broadcast_if_small, free_name

#: A group with this many past forecasts is trusted as much as all groups together.
PRIOR_FORECASTS = 20

_MODEL = "n", "bias", "centre", "middle", "slope", "trend"


def _slopes(sums: Row) -> tuple[float, float]:
    """By how much the observed value rises with the forecast, and by day, by least squares within groups.

    Where the past can't tell, it rises as the forecast does."""
    ff, dd, fd, fo, do = (value or 0.0 for value in sums)
    free = ff * dd - fd * fd
    if free > 1e-9 * ff * dd:
        return (fo * dd - do * fd) / free, (do * ff - fo * fd) / free
    return (fo / ff if ff else 1.0), 0.0


def fit(past: DataFrame, group: str, day: str, forecast: str, observed: str) -> DataFrame:
    """One row for each group, and one with a NULL group for groups without any past.

    n: past forecasts with an observed value. bias: the mean of observed minus forecast, drawn towards that of
    all groups where n is small. centre, middle: the means of the forecasts and of their days, a date counting
    as days since 1970. slope, trend: how the observed value rises with the forecast and by day, one number
    each for all groups. Rows without an observed value don't count.
    """
    rows = past.select(F.col(group).alias("group"), F.unix_date(day).cast("double").alias("d"), F.col(forecast).cast("double").alias("f"),
                       F.col(observed).cast("double").alias("o")).dropna()
    pairs = {"ff": ("f", "f"), "dd": ("d", "d"), "fd": ("f", "d"), "fo": ("f", "o"), "do": ("d", "o")}
    each = rows.groupBy("group").agg(
        F.count(F.lit(1)).alias("n"), F.avg("f").alias("centre"), F.avg("d").alias("middle"), F.avg(F.col("o") - F.col("f")).alias("own"),
        *(F.covar_pop(*pair).alias(name) for name, pair in pairs.items()))
    slope, trend = _slopes(each.agg(*(F.sum(F.col("n") * F.col(name)) for name in pairs)).first())
    bias = each.agg(F.sum(F.col("n") * F.col("own")) / F.sum("n")).first()[0] or 0.0
    drawn = (F.col("n") * F.col("own") + PRIOR_FORECASTS * F.lit(bias)) / (F.col("n") + PRIOR_FORECASTS)
    model = each.withColumns({"bias": drawn, "slope": F.lit(slope), "trend": F.lit(trend)}).select("group", *_MODEL)
    return model.unionByName(past.sparkSession.createDataFrame([(None, 0, bias, 0.0, 0.0, slope, trend)], model.schema))


def corrected(forecasts: DataFrame, model: DataFrame, group: str, day: str, forecast: str, name: str) -> DataFrame:
    """The forecasts with a column for the value to expect.

    That is the forecast plus its group's bias. The more past the group has, the more the distance from its
    mean forecast is replaced by what the model's slope and trend say.
    """
    known = free_name(forecasts.columns, "_known")
    parts = model.select(F.col("group").alias(group), F.struct(*_MODEL).alias(known))
    value, best = F.col(forecast).cast("double"), F.coalesce(F.col(known), parts.where(F.col(group).isNull()).select(known).scalar())
    season = best["trend"] * (F.unix_date(day) - best["middle"])
    trust = best["n"] / (best["n"] + PRIOR_FORECASTS)
    expected = value + best["bias"] + trust * ((best["slope"] - 1) * (value - best["centre"]) + season)
    return forecasts.join(broadcast_if_small(parts.where(F.col(group).isNotNull())), group, "left").withColumn(name, expected).drop(known)
