"""Small frames built inside tests; every row here is made up for the test."""

from __future__ import annotations

from trailkit.sources.tables import TRIPS_SCHEMA

P = "[-8.61,41.15]"


def track(n: int, fix: str = P) -> str:
    return "[" + ",".join([fix] * n) + "]"


def trips(spark, rows):
    """Trips from dicts; missing columns are null, ``src_order`` defaults to the position."""
    names = [f.name for f in TRIPS_SCHEMA.fields]
    full = []
    for i, r in enumerate(rows):
        r = dict(r)
        r.setdefault("src_order", i)
        r.setdefault("TAXI_ID", 20000001)
        r.setdefault("TIMESTAMP", 1372636800)
        r.setdefault("TRIP_ID", 1000 + i)
        full.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(full, TRIPS_SCHEMA)
