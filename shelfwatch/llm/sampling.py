"""Choosing a share of rows by a hash, the same ones in every run."""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Hash values told apart. A share of rows can be as small as one in so many.
PLACES = 1 << 52


def chosen(place: Column, share: Column) -> Column:
    """Whether a row belongs to the ``share`` (0 to 1) of rows with the lowest 52 bits of the hash ``place``."""
    return F.pmod(place, F.lit(PLACES)) < share * F.lit(float(PLACES))
