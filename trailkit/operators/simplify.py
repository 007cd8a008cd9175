"""Tracks with the fewest points that keep their shape within a given distance."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkit.functions.geo import flat_metres


def _segment_distances(points: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of each point from the segment between a and b."""
    along = b - a
    length = along @ along
    t = np.clip((points - a) @ along / length, 0, 1) if length else np.zeros(len(points))
    return np.hypot(*(points - a - t[:, None] * along).T)


def _in_sight(points: np.ndarray, i: int, within: float) -> np.ndarray:
    """Later points whose direction from point i meets the discs around all points between.

    All that a straight line from point i can reach are among them.
    """
    ahead = points[i + 1 :] - points[i]
    distance = np.hypot(*ahead.T)
    far = distance > within
    if not far.any():
        return np.arange(i + 1, len(points))
    angle = np.arctan2(ahead[:, 1], ahead[:, 0])
    angle = np.angle(np.exp(1j * (angle - angle[far.argmax()])))
    width = np.arcsin(np.minimum(within / np.maximum(distance, within), 1)) + 1e-9
    lowest = np.maximum.accumulate(np.where(far, angle - width, -np.inf))
    highest = np.minimum.accumulate(np.where(far, angle + width, np.inf))
    seen = np.ones(len(ahead), bool)
    seen[1:] = (angle[1:] >= lowest[:-1]) & (angle[1:] <= highest[:-1])
    return i + 1 + np.flatnonzero(seen)


def fewest_points(points: np.ndarray, within: float) -> list[int]:
    """Indexes of the smallest set of points, ends included, that has all others ``within`` its line.

    A search by number of points: those that one more segment can reach are
    visited once, until the end is among them.
    """
    if len(points) == 0:
        return []
    last = len(points) - 1
    # Of equal points in a row one is enough, but for the ends themselves.
    new = np.flatnonzero(np.r_[True, (points[1:] != points[:-1]).any(axis=1)])
    if len(new) == 1:
        return sorted({0, last})
    points = points[new]
    came_from, level = {0: 0}, [0]
    while len(points) - 1 not in came_from:
        following = []
        for i in level:
            for j in _in_sight(points, i, within)[::-1].tolist():
                if j not in came_from and (_segment_distances(points[i + 1 : j], points[i], points[j]) <= within).all():
                    came_from[j] = i
                    following.append(j)
            if len(points) - 1 in came_from:
                break
        level = following
    kept, at = [last], len(points) - 1
    while at := came_from[at]:
        kept.append(int(new[at]))
    return [0, *kept[::-1]]


def simplify_tracks(points: DataFrame, within_m: float = 50.0) -> DataFrame:
    """One line per taxi and calendar date through its points in time order.

    Every dropped point lies within ``within_m`` of the segment between its kept
    neighbours, and no line with fewer points allows this. Points have ``taxi, time,
    lat, lon, file_path, line_no``; equal times are ordered by the last two.
    A task holds the points of one taxi's day.
    """

    def simplify(day: pd.DataFrame) -> pd.DataFrame:
        day = day.sort_values(["time", "file_path", "line_no"])
        places = day[["lon", "lat"]].to_numpy()
        kept = fewest_points(flat_metres(places), within_m)
        row = (day.taxi.iloc[0], day.date.iloc[0], len(day), len(kept), places[kept].tolist())
        return pd.DataFrame([row], columns=["taxi", "date", "points", "kept", "line"])

    dated = points.select("taxi", F.to_date("time").alias("date"), "time", "lon", "lat", "file_path", "line_no")
    return dated.groupBy("taxi", "date").applyInPandas(
        simplify, "taxi long, date date, points long, kept long, line array<array<double>>"
    )
