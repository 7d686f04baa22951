"""Score bands: metrics to scores 1-5 by cut points.

With n the number of cut points at or below the value, an ascending score is
``1 + n`` and a descending one (recency: fewer days is better) ``5 - n``.
Bands are contiguous and open at both ends, so every non-NULL value scores.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Customer-value (RFM) cut points.
RFM_RECENCY_CUTS = (4, 7, 10, 16)
RFM_FREQUENCY_CUTS = (50, 100, 150, 200)
RFM_MONETARY_CUTS = (10000, 50000, 100000, 200000)

# Activity (RFE) cut points.
RFE_RECENCY_CUTS = (16, 31, 46, 61)
RFE_FREQUENCY_CUTS = (100, 200, 300, 400)
RFE_ENGAGEMENT_CUTS = (50, 150, 200, 250)


def cuts_at_or_below(value: Column, cuts) -> Column:
    """How many of the cut points are at or below the value."""
    n = F.lit(0)
    for cut in sorted(cuts):
        n = n + F.when(value >= F.lit(cut), 1).otherwise(0)
    return n


def band_score(value: Column, cuts, descending: bool = False) -> Column:
    """Score 1-5 (for four cuts); NULL stays NULL."""
    n = cuts_at_or_below(value, cuts)
    score = (F.lit(len(cuts) + 1) - n) if descending else (F.lit(1) + n)
    return F.when(value.isNotNull(), score.cast("int"))
