"""Once-per-key reduction of tables whose repeated rows are exact copies.

The raw fact tables repeat some rows whole, and rows sharing a key are
always copies of each other. Every query that counts or sums reduces them to
one row per key first, and always *after* its own filters and column
pruning, so the shuffle carries as few rows and columns as possible.

Because same-key rows are copies, the distinct projected rows are exactly
one row per key. For results, ``distinct()`` plans as a hash aggregate keyed on the
projected columns, with a map-side partial step (copies inside one input
split never cross the network) and no sort, even when text columns are
carried; ``dropDuplicates`` on the key alone would need ``first()`` buffers,
which fall back to a sort-based aggregate for text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RESULT_KEY = ["resultId"]
LAP_KEY = ["raceId", "driverId", "lap"]


def distinct_results(results: DataFrame, *columns: str) -> DataFrame:
    """Results reduced to one row per resultId, keeping ``columns``."""
    wanted = ["resultId"] + [c for c in columns if c != "resultId"]
    return results.select(*wanted).distinct()


def distinct_laps(laps: DataFrame, *columns: str, by: Sequence[str] = ("raceId", "driverId")) -> DataFrame:
    """Lap rows reduced to one row per (raceId, driverId, lap).

    Rows are dealt out by ``by``, a part of that key, and sorted, so that copies lie
    together. Few laps are copies: hash tables of them, before or after the shuffle,
    would hold nearly every row. Whatever groups or joins by ``by`` afterwards needs
    no further shuffle.
    """
    wanted = LAP_KEY + [c for c in columns if c not in LAP_KEY]
    alike = Window.partitionBy(*wanted).orderBy("lap")
    dealt = laps.select(*wanted).repartition(*by).withColumn("_turn", F.row_number().over(alike))
    return dealt.filter("_turn = 1").drop("_turn")
