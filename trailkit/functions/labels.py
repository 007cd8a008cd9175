"""Travel-mode labels of points and intervals.

Label ids: 0 unknown, 1 taxi_stand, 2 taxi_central, 3 taxi_street. Trips map
to modes by call type: ``A`` (central dispatch) is taxi_central, ``B``
(taxi stand) is taxi_stand and anything else is taxi_street.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label ids and their canonical names.
LABEL_NAMES = {0: "unknown", 1: "taxi_stand", 2: "taxi_central", 3: "taxi_street"}
LABEL_ORDER = ["unknown", "taxi_stand", "taxi_central", "taxi_street"]


def label_of_mode(mode: Column) -> Column:
    """Mode text to label id; names match exactly, anything else is 0."""
    return (
        F.when(mode == "taxi_stand", F.lit(1))
        .when(mode == "taxi_central", F.lit(2))
        .when(mode == "taxi_street", F.lit(3))
        .otherwise(F.lit(0))
    )


def name_of_label(label: Column) -> Column:
    """Label id to its canonical name; unrecognised ids are ``unknown``."""
    return (
        F.when(label == 1, F.lit("taxi_stand"))
        .when(label == 2, F.lit("taxi_central"))
        .when(label == 3, F.lit("taxi_street"))
        .otherwise(F.lit("unknown"))
    )


def mode_of_call_type(call_type: Column) -> Column:
    """Trip call type to travel mode: exactly ``A`` central, exactly ``B`` stand, else street."""
    return (
        F.when(call_type == "A", F.lit("taxi_central"))
        .when(call_type == "B", F.lit("taxi_stand"))
        .otherwise(F.lit("taxi_street"))
    )
