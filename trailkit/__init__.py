"""trailkit: Spark DataFrame operators for taxi trips and GPS trajectories.

The library validates and geofences GPS tracks, finds and resolves repeated
trips, profiles trip lengths, answers fleet-activity questions, expands trips
into timestamped points, labels points by time interval, and reads and writes
trajectory trees, CSV, Parquet and catalog tables. Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions so that
Catalyst can prune, push down and codegen the whole plan.
"""

__version__ = "0.1.0"
