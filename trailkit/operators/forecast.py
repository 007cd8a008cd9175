"""Expected trip starts per map zone and hour, learned from earlier weeks.

Demand follows the hour of the week. Most zones have too few trips to show that
on their own, so each rate is drawn towards a coarser one: an hour of the day
towards the fleet's mean, an hour of the week towards its hour of the day, and a
zone's hour of the week towards the zone's share of the fleet's. The more trips
a rate rests on, the less it is drawn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkit.functions.geo import cell
from trailkit.functions.timefmt import seconds_to_ntz

ZONE = ["lat_zone", "lon_zone"]
WEEK = 168
"""Hours of a week."""

PRIOR_TRIPS = 30.0
"""Trips at which a rate lies halfway between its own count and the coarser rate."""


def hourly_starts(trips: DataFrame) -> DataFrame:
    """Trips per zone of 0.01 degree and hour since 1970, from ``TIMESTAMP`` and ``first_fix``, ``[lon, lat]``."""
    return trips.groupBy(
        cell(F.get("first_fix", 1), 2).alias("lat_zone"),
        cell(F.get("first_fix", 0), 2).alias("lon_zone"),
        F.floor(F.col("TIMESTAMP") / 3600).alias("hour"),
    ).agg(F.count(F.lit(1)).alias("trips"))


def _rate(trips, hours, coarser):
    """Trips per hour, drawn towards a coarser rate; numbers or columns."""
    return (trips + PRIOR_TRIPS) / (hours + PRIOR_TRIPS / coarser)


def fleet_week(trips_per_hour: dict[int, int], days: list[int]) -> list[float]:
    """The fleet's rate in each hour of the week, as a multiple of its mean rate.

    ``trips_per_hour`` counts past trips by hour of the week, ``days`` the past days by day of the week.
    """
    mean = sum(trips_per_hour.values()) / (24 * sum(days))
    of_day = [_rate(sum(trips_per_hour.get(h, 0) for h in range(hour, WEEK, 24)), sum(days), mean) for hour in range(24)]
    return [_rate(trips_per_hour.get(h, 0), days[h // 24], of_day[h % 24]) / mean for h in range(WEEK)]


def demand_forecast(starts: DataFrame, test_days: int = 28) -> DataFrame:
    """Trips and their forecast for every zone with a past trip and each hour of the last ``test_days`` dates.

    ``starts`` comes from :func:`hourly_starts`; store it first, as it is read
    several times. Only dates before the test dates are learned from.
    ``mean_trips`` is the zone's mean per hour over that past, for comparison.
    Without a past there are no rows.
    """
    first, last = starts.agg(F.min(F.floor(F.col("hour") / 24)), F.max(F.floor(F.col("hour") / 24))).first()
    first, last = first or 0, last or 0
    test = last - test_days + 1
    # Hour 0 of 1970 begins a "week" here; only the period of 168 hours matters.
    days = [len(range(first + (day - first) % 7, test, 7)) for day in range(7)]
    slot = F.pmod("hour", F.lit(WEEK)).cast("int")
    past = starts.where(F.col("hour") < test * 24).withColumn("slot", slot)
    seen = {r.slot: r.trips for r in past.groupBy("slot").agg(F.sum("trips").alias("trips")).collect()}
    week = fleet_week(seen, days) if seen else [1.0] * WEEK

    def of_slot(values: list) -> Column:
        return F.get(F.array(*(F.lit(v) for v in values)), F.col("slot"))

    hours = F.explode(F.sequence(F.lit(test * 24), F.lit(last * 24 + 23))).alias("hour")
    zones = past.groupBy(*ZONE).agg((F.sum("trips") / F.lit(max(1, 24 * sum(days)))).alias("mean_trips"))
    grid = zones.select(*ZONE, "mean_trips", hours).withColumn("slot", slot)
    own = past.groupBy(*ZONE, "slot").agg(F.sum("trips").alias("own"))
    own_days = of_slot([days[h // 24] for h in range(WEEK)])
    forecast = _rate(F.coalesce("own", F.lit(0)), own_days, F.col("mean_trips") * of_slot(week))
    return grid.join(own, [*ZONE, "slot"], "left").join(starts, [*ZONE, "hour"], "left").select(
        *ZONE,
        seconds_to_ntz(F.col("hour") * 3600).alias("hour_start"),
        F.coalesce("trips", F.lit(0)).alias("trips"),
        forecast.alias("forecast"),
        "mean_trips",
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Squared errors of a forecast and of each zone's mean, over zones and hours and over the fleet's hours."""
    fleet = forecast.groupBy("hour_start").agg(*(F.sum(c).alias(c) for c in ("trips", "forecast", "mean_trips")))

    def errors(rows: DataFrame, level: str) -> DataFrame:
        squares = [F.sum(F.pow(F.col("trips") - F.col(c), 2)).alias(name) for c, name in (("forecast", "forecast_error"), ("mean_trips", "mean_error"))]
        return rows.agg(F.lit(level).alias("level"), F.count(F.lit(1)).alias("rows"), *squares)

    return errors(forecast, "zone and hour").union(errors(fleet, "hour"))
