"""Delivery file names: ``<source>_<yyyyMMdd>T<HHmmss>.<ext>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchored at both ends with \z, so a trailing space or line break never parses.
DELIVERY_NAME_PATTERN = r"^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)\z"


def delivery_name_parts(name: Column | str) -> dict[str, Column]:
    """Columns derived from a delivery name, null where the name does not parse.

    ``source`` is everything before the last underscore, the stamp must be a
    real calendar date and time, and the extension keeps its case."""
    n = F.col(name) if isinstance(name, str) else name
    matches = n.rlike(DELIVERY_NAME_PATTERN)
    source = F.regexp_extract(n, DELIVERY_NAME_PATTERN, 1)
    day = F.regexp_extract(n, DELIVERY_NAME_PATTERN, 2)
    clock = F.regexp_extract(n, DELIVERY_NAME_PATTERN, 3)
    ext = F.regexp_extract(n, DELIVERY_NAME_PATTERN, 4)
    hh = F.substring(clock, 1, 2).cast("int")
    mi = F.substring(clock, 3, 2).cast("int")
    ss = F.substring(clock, 5, 2).cast("int")
    stamp = F.when(
        matches & (hh <= 23) & (mi <= 59) & (ss <= 59),
        F.try_make_timestamp_ntz(
            F.substring(day, 1, 4).cast("int"),
            F.substring(day, 5, 2).cast("int"),
            F.substring(day, 7, 2).cast("int"),
            hh,
            mi,
            ss,
        ),
    )
    valid = stamp.isNotNull()
    return {
        "valid": valid,
        "source": F.when(valid, source),
        "stamp": stamp,
        "ext": F.when(valid, ext),
        "object_name": F.when(valid, F.concat(source, F.lit("."), ext)),
        "partition_path": F.when(
            valid,
            F.concat_ws(
                "/", F.substring(day, 1, 4), F.substring(day, 5, 2), F.substring(day, 7, 2),
                F.substring(clock, 1, 2),
            ),
        ),
    }
