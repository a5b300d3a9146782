"""A data folder of awkward rows, all made up and many corrupted on purpose.

One symbol holds a third of the rows. Times crowd around midnight and the top of the hour, bars need
not start on the minute, prices have spare digits, and each table is split over several files.
"""

import json
import math
import random

from tests.builders import write_table

_SYMBOLS = ["HOT"] * 6 + ["AAA", "BBB", "FLAT"] * 3 + ["aaa", " AAA", "", "ÖL"]
_EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -1.5,
    0.004,
    0.005,
    1e5,
    100000.01,
    3e7,
]
