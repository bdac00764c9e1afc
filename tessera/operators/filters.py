"""Row filters for range features and protected-area parcels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Code lists a range feature must pass to take part in an overlay: extant or probably extant presence,
# native or reintroduced origin, resident, breeding or non-breeding season.
DEFAULT_PRESENCE = (1, 2)
DEFAULT_ORIGIN = (1, 2)
DEFAULT_SEASONAL = (1, 2, 3)


def code_filter(presence=DEFAULT_PRESENCE, origin=DEFAULT_ORIGIN, seasonal=DEFAULT_SEASONAL) -> Column:
    """True when all three codes are in their lists; a NULL code fails (``isin`` gives NULL, filtered out)."""
    return (F.col("presence").isin(list(presence)) & F.col("origin").isin(list(origin))
            & F.col("seasonal").isin(list(seasonal)))


def filter_ranges(df: DataFrame, presence=DEFAULT_PRESENCE, origin=DEFAULT_ORIGIN, seasonal=DEFAULT_SEASONAL,
                  ids: Iterable[int] | None = None) -> DataFrame:
    """Keep range rows passing the code lists, optionally only for chosen species ids."""
    out = df.filter(code_filter(presence, origin, seasonal))
    if ids is not None:
        out = out.filter(F.col("id_no").isin([int(i) for i in ids]))
    return out


def distinct_features(ranges: DataFrame) -> DataFrame:
    """One row per objectid: rows repeating an objectid are identical copies."""
    return ranges.dropDuplicates(["objectid"])


def distinct_parcels(zones: DataFrame) -> DataFrame:
    """One row per wdpa_pid: rows repeating a parcel id are identical copies."""
    return zones.dropDuplicates(["wdpa_pid"])


def valid_sightings(sightings: DataFrame) -> DataFrame:
    """Sightings with usable coordinates, one row per obs_id (repeats are identical copies)."""
    return (sightings
            .filter(F.col("lon").isNotNull() & F.col("lat").isNotNull()
                    & F.col("lon").between(-180.0, 180.0) & F.col("lat").between(-90.0, 90.0))
            .dropDuplicates(["obs_id"]))
