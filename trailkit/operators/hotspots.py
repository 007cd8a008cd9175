"""Places where many trips start: dense clusters of points, however the area is divided.

A start with enough others near it is dense, and dense starts near each other
share a cluster. Map cells are compared before places: mostly, all places of two
cells are within reach of each other, or none. Only pairs of cells that leave a
question open are halved and compared again, so few places are left to compare one by one, and
the work grows with the starts instead of their square.

All starts in one cell of the first size are near each other, so clusters are made of
such cells. Only those with dense starts matter, and as each needs a fixed share of
all starts around it, their number is bounded whatever the size of the table; the
few links between them are followed on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailkit.functions.geo import EARTH_RADIUS_M, haversine_m
from trailkit.sources.tables import stored

#: Cells are halved until a pair of them leaves at most this many pairs of places to compare, on average.
PLACE_PAIRS = 64
#: Metres that bounds between cells are widened by, so that rounding decides nothing.
SLACK_M = 1e-6


def _clusters(links: list[tuple]) -> dict[tuple, int]:
    """A number for each cell, equal for cells that links connect."""
    parent: dict[tuple, tuple] = {}

    def root(cell: tuple) -> tuple:
        parent.setdefault(cell, cell)
        while parent[cell] != cell:
            parent[cell] = parent[parent[cell]]
            cell = parent[cell]
        return cell

    for a, b in links:
        parent[root(a)] = root(b)
    numbers: dict[tuple, int] = {}
    return {cell: numbers.setdefault(root(cell), len(numbers)) for cell in list(parent)}


def _cell(level: int) -> Column:
    """The cell of a place after halving the first size ``level`` times."""
    return F.struct(*(F.floor(F.col(c) * float(2**level)).alias(c) for c in ("x", "y")))


def _cells(places: DataFrame, level: int, side: str) -> DataFrame:
    """Cells that hold places, with the cell they are a quarter of and the bounds of their places."""
    cells = places.groupBy(_cell(level).alias("cell")).agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("places"),
        *(f(c).alias(f"{c}_{name}") for c in ("lon", "lat") for f, name in ((F.min, "from"), (F.max, "to"))),
        F.min("cluster").alias("cluster"),
        F.max("cluster").alias("last_cluster"),
    )
    halved = min(level, 1)
    above = F.struct(*(F.shiftright(F.col("cell")[c], halved).alias(c) for c in ("x", "y")))
    return cells.withColumn("above", above).select(*(F.col(c).alias(f"{c}_{side}") for c in [*cells.columns, "above"]))


def _bounds() -> tuple[Column, Column]:
    """The least and the greatest distance that places of cells ``a`` and ``b`` can have."""

    def apart(c: str) -> tuple[Column, Column]:
        ends = [F.col(f"{c}_from_b") - F.col(f"{c}_to_a"), F.col(f"{c}_from_a") - F.col(f"{c}_to_b")]
        return F.greatest(F.lit(0.0), *ends), -F.least(*ends)

    def metres(lon: Column, lat: Column, at: Column) -> Column:
        h = F.pow(F.sin(F.radians(lat) / 2), 2) + F.pow(F.cos(F.radians(at)) * F.sin(F.radians(lon) / 2), 2)
        return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))

    (near_lon, far_lon), (near_lat, far_lat) = apart("lon"), apart("lat")
    south, north = F.least("lat_from_a", "lat_from_b"), F.greatest("lat_to_a", "lat_to_b")
    # More than half the way round the Earth, places come closer again.
    near_lon = F.greatest(F.lit(0.0), F.least(near_lon, 360 - far_lon))
    least = metres(near_lon, near_lat, F.greatest(F.abs(south), F.abs(north)))
    return least - SLACK_M, metres(F.least(far_lon, F.lit(180.0)), far_lat, F.greatest(F.lit(0.0), south, -north)) + SLACK_M


def _compare(
    pairs: DataFrame, left: DataFrame, right: DataFrame, radius_m: float, judge: Callable[[DataFrame], DataFrame], most: int
) -> tuple[list[DataFrame], DataFrame]:
    """Compares the places of ``left`` and ``right`` in ``pairs`` of cells, by ever smaller cells first.

    ``judge`` gets pairs of cells that may hold places within reach, with ``least_m`` and ``most_m`` between them.
    It keeps those that matter and adds ``answer``, null where smaller cells must tell. Returns the answered
    pairs of every level, and the pairs of places within reach that are left without an answer.
    """
    own = [c for c in pairs.columns if c not in ("cell_a", "cell_b")]
    answered: list[DataFrame] = []
    level = 0
    while True:
        above = pairs.withColumnsRenamed({"cell_a": "above_a", "cell_b": "above_b"})
        found = above.join(_cells(left, level, "a"), "above_a").join(_cells(right, level, "b"), "above_b")
        least_m, most_m = _bounds()
        found = found.withColumns({"least_m": least_m, "most_m": most_m}).where(F.col("least_m") <= radius_m)
        found = judge(found).select("cell_a", "cell_b", "places_a", "places_b", "answer", *own)
        found = stored(found.withColumn("level", F.lit(level)), "compared-cells")
        answered.append(found.where("answer is not null"))
        pairs = found.where("answer is null")
        left_over = pairs.agg(F.sum(F.col("places_a") * F.col("places_b")).alias("places"), F.count(F.lit(1)).alias("cells")).first()
        pairs = pairs.select("cell_a", "cell_b", *own)
        if (left_over.places or 0) <= most * left_over.cells:
            break
        level += 1
    sides = [
        places.select(_cell(level).alias(f"cell_{side}"), *(F.col(c).alias(f"{c}_{side}") for c in ("lon", "lat", "n", "first", "cluster")))
        for places, side in ((left, "a"), (right, "b"))
    ]
    distance = haversine_m(F.col("lon_a"), F.col("lat_a"), F.col("lon_b"), F.col("lat_b"))
    met = pairs.join(sides[0], "cell_a").join(sides[1], "cell_b").withColumn("distance", distance)
    return answered, met.where(F.col("distance") <= radius_m)


def _answers(places: DataFrame, answered: list[DataFrame]) -> DataFrame:
    """``lon, lat, answer`` of the places in answered cells."""
    found = [
        places.withColumn("cell_a", _cell(level)).join(cells.select("cell_a", "answer").distinct(), "cell_a").select("lon", "lat", "answer")
        for level, cells in enumerate(answered)
    ]
    return reduce(DataFrame.unionByName, found)


def pickup_hotspots(
    starts: DataFrame, radius_m: float = 100.0, share: float = 0.001, place_pairs: int = PLACE_PAIRS
) -> DataFrame:
    """Clusters of trip starts with their trips, taxis and mean place.

    ``starts`` has ``src_order`` (unique), ``TAXI_ID``, ``lon``, ``lat``; store it first. A start is
    dense with a ``share`` of all starts, at least 2, within ``radius_m``, itself included.
    Others join the cluster of the nearest dense start in reach, ties by the smallest
    ``src_order``. A cluster is named by the smallest ``src_order`` of its dense starts.
    ``place_pairs`` changes only how soon places are compared one by one, never the result.
    """
    total = starts.agg(F.count(F.lit(1)).alias("n"), F.min(F.abs("lat")).alias("lat")).first()
    # Counted in whole numbers, so that no share of a start is lost to rounding.
    least = max(2, -(-total.n // round(1 / share)))
    reach_lat = math.degrees(radius_m / EARTH_RADIUS_M) * (1 + 1e-6)
    # A cell's diagonal is within reach, also where degrees of longitude are longest.
    high = reach_lat / math.sqrt(2) * (1 - 1e-5)
    wide = high / math.cos(math.radians(total.lat or 0))
    places = stored(
        starts.where(F.col("lat").between(-90, 90) & (F.abs("lon") < math.inf))
        .groupBy("lon", "lat")
        .agg(F.count(F.lit(1)).alias("n"), F.min("src_order").alias("first"))
        .withColumns({"x": F.col("lon") / wide, "y": F.col("lat") / high, "cluster": F.lit(0)}),
        "start-places",
    )

    def around(places: DataFrame) -> DataFrame:
        """Every cell of places with each cell that their reach touches."""
        cells = _cells(places, 0, "a")
        lat = F.least(F.greatest(F.abs("lat_from_a"), F.abs("lat_to_a")) + reach_lat, F.lit(90.0))
        reach_lon = F.lit(reach_lat) / F.greatest(F.cos(F.radians(lat)), F.lit(1e-6))
        x = F.sequence(F.floor((F.col("lon_from_a") - reach_lon) / wide), F.floor((F.col("lon_to_a") + reach_lon) / wide))
        y = F.sequence(F.floor((F.col("lat_from_a") - reach_lat) / high), F.floor((F.col("lat_to_a") + reach_lat) / high))
        cells = cells.select("cell_a", F.explode(x).alias("x"), y.alias("y")).select("cell_a", "x", F.explode("y").alias("y"))
        return cells.select("cell_a", F.struct("x", "y").alias("cell_b"))

    cell = Window.partitionBy("cell_a")
    within = F.col("most_m") <= radius_m

    def crowded(pairs: DataFrame) -> DataFrame:
        """Counts the starts surely near a cell's places; they are dense with enough of them."""
        possible = F.col("sure") + F.sum("n_b").over(cell)
        sure = F.col("sure") + F.sum(F.when(within, F.col("n_b")).otherwise(0)).over(cell)
        pairs = pairs.withColumns({"possible": possible, "sure": sure}).where(F.col("possible") >= least)
        pairs = pairs.withColumns({"answer": F.when(F.col("sure") >= least, 1), "west": F.min("lon_from_b").over(cell)})
        # An answered cell needs no more than one of its pairs.
        return pairs.where(F.when(F.col("answer").isNull(), ~within).otherwise(F.col("lon_from_b") == F.col("west")))

    answered, met = _compare(around(places).withColumn("sure", F.lit(0).cast("long")), places, places, radius_m, crowded, place_pairs)
    counts = met.groupBy(F.col("lon_a").alias("lon"), F.col("lat_a").alias("lat")).agg((F.first("sure") + F.sum("n_b")).alias("around"))
    found = _answers(places, answered).select("lon", "lat").unionByName(counts.where(F.col("around") >= least).select("lon", "lat"))
    dense = stored(places.join(found, ["lon", "lat"]).select(*places.columns), "dense-places")

    def linked(pairs: DataFrame) -> DataFrame:
        """Links two first cells once any places in them are surely near each other."""
        nearest = F.min("most_m").over(Window.partitionBy("from", "to"))
        return pairs.withColumn("answer", F.when(nearest <= radius_m, 1))

    once = around(dense).where(F.col("cell_a") <= F.col("cell_b")).withColumns({"from": F.col("cell_a"), "to": F.col("cell_b")})
    answered, met = _compare(once, dense, dense, radius_m, linked, place_pairs)
    links = reduce(DataFrame.unionByName, [pairs.select("from", "to") for pairs in [*answered, met]]).distinct().collect()
    clusters = _clusters([(tuple(a), tuple(b)) for a, b in links])
    numbers = starts.sparkSession.createDataFrame([(x, y, n) for (x, y), n in clusters.items()], "cx long, cy long, cluster int")
    own = (F.floor("x") == F.col("cx")) & (F.floor("y") == F.col("cy"))
    others = places.join(dense, ["lon", "lat"], "left_anti")
    dense = stored(dense.drop("cluster").join(F.broadcast(numbers), own).select(*places.columns), "clustered-places")

    def joining(pairs: DataFrame) -> DataFrame:
        """Keeps the cells that may hold the nearest dense place; the rest is clear if they share a cluster."""
        pairs = pairs.withColumn("nearest", F.min("most_m").over(cell)).where(F.col("least_m") <= F.col("nearest"))
        one = F.min("cluster_b").over(cell) == F.max("last_cluster_b").over(cell)
        return pairs.withColumn("answer", F.when(one & (F.col("nearest") <= radius_m), F.col("cluster_b")))

    answered, met = _compare(around(others), others, dense, radius_m, joining, place_pairs)
    nearest = met.groupBy(F.col("lon_a").alias("lon"), F.col("lat_a").alias("lat")).agg(F.min(F.struct("distance", "first_b", "cluster_b")).alias("to"))
    joined = _answers(others, answered).unionByName(nearest.select("lon", "lat", F.col("to.cluster_b").alias("answer")))
    joined = joined.select("lon", "lat", F.col("answer").alias("cluster"), F.lit(None).cast("long").alias("first"))
    members = dense.select("lon", "lat", "cluster", "first").unionByName(joined)
    return (
        starts.join(members, ["lon", "lat"])
        .groupBy("cluster")
        .agg(
            F.min("first").alias("hotspot"),
            F.count(F.lit(1)).alias("trips"),
            F.count_distinct("TAXI_ID").alias("taxis"),
            F.avg("lat").alias("lat"),
            F.avg("lon").alias("lon"),
        )
        .drop("cluster")
    )
