"""Neighbourhood name normalisation.

Request-side names are typed by hand ("East - Park", "east park") while the
accident side uses slugs ("east-park").  The name key removes every ASCII
space and hyphen and lower-cases the rest, so spellings that differ only in
case, spaces or hyphens meet.  Tabs, other punctuation and accents are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicflow.functions._cols import ColumnOrName, col


def name_key(c: ColumnOrName) -> Column:
    """Name with ASCII spaces and hyphens removed, then lower-cased; null stays null."""
    return F.lower(F.translate(col(c), " -", ""))
