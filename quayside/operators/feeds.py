"""What past deliveries tell about their feeds: contracts that nearly all of them
kept, and the deliveries that declarations without a file name describe."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.values import SECONDS_PER_DAY, seconds_of_day
from quayside.session import new_run_dir
from quayside.sinks.files import stored


def _share_of(total: Column, share: float) -> Column:
    """The least whole number that is at least ``share`` of ``total``."""
    return F.ceil(F.lit(Decimal(str(share))) * total).cast("bigint")


def narrowest_ranges(counts: DataFrame) -> DataFrame:
    """Per ``object_name`` the narrowest range ``low`` to ``high`` of ``value``
    that holds at least ``needed`` rows; of several, the lowest.

    ``counts`` has ``object_name``, ``value``, ``n`` (rows with that value) and
    ``needed``.  Sorted by their running totals, the end of the range that
    starts at a value is the next value whose total reaches far enough, so no
    two values are compared with each other."""
    total = F.sum("n").over(Window.partitionBy("object_name").orderBy("value"))
    start = F.struct((F.col("total") - F.col("n") + F.col("needed")).alias("place"), F.lit(0).alias("is_end"), "value")
    end = F.struct(F.col("total").alias("place"), F.lit(1).alias("is_end"), "value")
    marks = counts.withColumn("total", total).select("object_name", F.inline(F.array(start, end)))
    later = Window.partitionBy("object_name").orderBy(F.desc("place"), F.desc("is_end")).rowsBetween(Window.unboundedPreceding, 0)
    high = F.min(F.when(F.col("is_end") == 1, F.col("value"))).over(later)
    ranges = marks.withColumn("high", high).where((F.col("is_end") == 0) & F.col("high").isNotNull())
    best = F.min(F.struct((F.col("high") - F.col("value")).alias("width"), F.col("value").alias("low"), "high"))
    return ranges.groupBy("object_name").agg(best.alias("best")).select("object_name", "best.low", "best.high")


def arrival_windows(arrivals: DataFrame, share: float) -> DataFrame:
    """Per ``object_name`` the least buffer that lets ``share`` of its arrivals
    be in time, and the arrival that is then the best expected time.

    ``arrivals`` has ``object_name`` and ``second`` (of the day).  An arrival is
    in time up to ``buffer_minutes`` before the expected time, also across
    midnight: the clock is laid out twice, so that no window wraps."""
    counts = arrivals.groupBy("object_name", "second").agg(F.count("*").alias("n"))
    needed = _share_of(F.sum("n").over(Window.partitionBy("object_name")), share)
    twice = counts.withColumn("needed", needed).select(
        "object_name", "n", "needed", F.explode(F.array("second", F.col("second") + SECONDS_PER_DAY)).alias("value")
    )
    buffers = narrowest_ranges(twice).select("object_name", F.ceil((F.col("high") - F.col("low")) / 60).cast("int").alias("buffer_minutes"))

    # In time are all up to the expected time but those before its window, which is shorter than a day.
    width = F.least(F.col("buffer_minutes") * 60, F.lit(SECONDS_PER_DAY - 1))
    upto = F.sum("n").over(Window.partitionBy("object_name").orderBy("value"))
    arrived = F.struct(F.col("value").alias("place"), F.lit(1).alias("arrived"), "n", F.lit(None).cast("int").alias("expected"), "upto")
    opened = F.struct((F.col("value") - width).alias("place"), F.lit(0).alias("arrived"), F.lit(0).cast("bigint").alias("n"), F.col("value").alias("expected"), "upto")
    marks = twice.withColumn("upto", upto).join(buffers, "object_name").select("object_name", "buffer_minutes", F.inline(F.array(arrived, opened)))
    before = F.sum("n").over(Window.partitionBy("object_name").orderBy("place", "arrived").rowsBetween(Window.unboundedPreceding, 0))
    tried = marks.withColumn("in_time", F.col("upto") - before).where(F.col("expected") >= SECONDS_PER_DAY)
    best = F.min(F.struct(-F.col("in_time"), F.col("expected") - SECONDS_PER_DAY)).alias("best")
    return tried.groupBy("object_name", "buffer_minutes").agg(best).select("object_name", "buffer_minutes", F.col("best.col2").alias("second"))


def propose_contracts(deliveries: DataFrame, share: float = 0.9) -> DataFrame:
    """Per logical object the tightest contract that at least ``share`` of its
    deliveries kept.

    ``deliveries`` has ``object_name``, ``records``, ``arrival_time`` and
    ``declared_size``.  Deliveries are counted per object and value before any
    sort, so a busy feed sorts its distinct values only."""
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {share}")
    totals = deliveries.groupBy("object_name").agg(F.count("*").alias("deliveries"))
    rows = deliveries.groupBy("object_name", F.col("records").alias("value")).agg(F.count("*").alias("n"))
    bounds = narrowest_ranges(rows.withColumn("needed", _share_of(F.sum("n").over(Window.partitionBy("object_name")), share)))
    sizes = deliveries.where(F.col("declared_size").isNotNull()).groupBy("object_name", "declared_size").agg(F.count("*").alias("n"))
    usual = sizes.groupBy("object_name").agg(F.min(F.struct(-F.col("n"), "declared_size"))["declared_size"].alias("expected_size"))
    arrivals = deliveries.where(F.col("arrival_time").isNotNull()).select("object_name", seconds_of_day("arrival_time").alias("second"))
    out = totals
    for part in (bounds, usual, arrival_windows(arrivals, share)):
        out = out.join(part, "object_name", "left")
    expected = F.to_timestamp_ntz(F.lit("1900-01-01 00:00:00")) + F.make_dt_interval(secs=F.col("second"))
    return out.select(
        "object_name",
        "deliveries",
        F.col("low").alias("min_rows"),
        F.col("high").alias("max_rows"),
        "expected_size",
        expected.alias("expected_time"),
        "buffer_minutes",
    )


def _micros(time: str) -> Column:
    """Microseconds since 1970 of a timestamp without time zone."""
    second = (F.extract(F.lit("SECOND"), F.col(time)) * 1000000).cast("bigint")
    minutes = F.unix_date(F.col(time).cast("date")).cast("bigint") * 1440 + F.hour(time) * 60 + F.minute(time)
    return minutes * 60000000 + second


def _nearest(events: DataFrame, reach: int) -> DataFrame:
    """Each event with the pair (``pair_file``, ``pair_declared``) it would form
    with the nearest event of the other kind, if one lies within ``reach``.

    Events meet in stretches of time as long as ``reach``, each with copies of
    its neighbours' events, so a busy feed is spread over many tasks."""
    stretch = F.floor(F.col("micros") / reach)
    spread = events.withColumn("own", stretch).withColumn("stretch", F.explode(F.array(stretch - 1, stretch, stretch + 1)))
    cell = Window.partitionBy("object_name", "stretch")
    is_file = F.col("file_id").isNotNull()
    for side, sign, order in (("before", 1, F.asc("micros")), ("after", -1, F.desc("micros"))):
        place = (F.col("micros") * sign).alias("place")
        seen = cell.orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        spread = spread.withColumns(
            {
                f"file_{side}": F.max(F.when(is_file, F.struct(place, (-F.col("file_id")).alias("id")))).over(seen),
                f"declared_{side}": F.max(F.when(~is_file, F.struct(place, "declared"))).over(seen),
            }
        )
    own = spread.where(F.col("own") == F.col("stretch"))

    def away(column: str) -> Column:
        return F.abs(F.col(f"{column}.place") - F.col("micros") * (1 if column.endswith("before") else -1))

    # Of two equally near declarations the earlier one counts, of two such files the one with the smaller id.
    earlier = F.col("declared_after").isNull() | (away("declared_before") <= away("declared_after"))
    declared = F.when(earlier, F.struct(away("declared_before").alias("away"), F.col("declared_before.declared"))).otherwise(
        F.struct(away("declared_after").alias("away"), F.col("declared_after.declared"))
    )
    files = [F.when(F.col(c).isNotNull(), F.struct(away(c).alias("away"), (-F.col(f"{c}.id")).alias("id"))) for c in ("file_before", "file_after")]
    return (
        own.withColumns({"near_declared": declared, "near_file": F.array_min(F.array(*files))})
        .select(
            *events.columns,
            F.when(is_file, F.col("near_declared.away")).otherwise(F.col("near_file.away")).alias("away"),
            F.coalesce("file_id", "near_file.id").alias("pair_file"),
            F.when(is_file, F.col("near_declared.declared")).otherwise(F.col("declared")).alias("pair_declared"),
        )
        .where(F.col("away") <= reach)
    )


def match_declarations(deliveries: DataFrame, declared: DataFrame, max_minutes: int = 60) -> DataFrame:
    """Give each delivery the declaration of its object that arrived closest to
    its landing, at most ``max_minutes`` apart; each declaration serves once.

    ``deliveries`` has ``file_id``, ``object_name``, ``landed_time`` and
    ``records``.  Pairs are taken closest first.  A pair whose two sides are
    each other's nearest can be taken at once, whatever happens elsewhere, so
    every pass over the feeds takes all such pairs and leaves the rest to the
    next one; what has no partner in reach drops out."""
    spark = deliveries.sparkSession
    reach = max_minutes * 60000000
    figures = ["declared_count", "declared_balance", "declared_size", "arrival_time"]
    files = deliveries.where(F.col("landed_time").isNotNull()).select(
        "object_name", _micros("landed_time").alias("micros"), "file_id"
    )
    told = declared.where(F.col("arrival_time").isNotNull()).select("object_name", *figures).distinct()
    told = told.select("object_name", _micros("arrival_time").alias("micros"), F.struct(*figures).alias("declared"))
    events = files.unionByName(told, allowMissingColumns=True).where(F.col("object_name").isNotNull())
    root, taken = new_run_dir(spark, "matched-declarations"), []
    while True:
        both = F.count("*").over(Window.partitionBy("pair_file", "pair_declared")) == 2
        near = stored(_nearest(events, max(reach, 1)).where(F.col("away") <= reach).withColumn("taken", both), f"{root}/pass-{len(taken)}")
        taken.append(near.where(F.col("taken") & F.col("file_id").isNotNull()).select("file_id", "away", "pair_declared"))
        events = near.where(~F.col("taken")).select(*events.columns)
        if events.isEmpty():
            break
    pairs = taken[0]
    for more in taken[1:]:
        pairs = pairs.unionByName(more)
    count = F.col("pair_declared.declared_count")
    return deliveries.join(pairs, "file_id", "left").select(
        "file_id",
        "object_name",
        F.col("pair_declared.arrival_time").alias("arrival_time"),
        F.floor(F.col("away") / 1000000).alias("seconds_apart"),
        count.alias("declared_count"),
        F.col("pair_declared.declared_balance").alias("declared_balance"),
        "records",
        (count == F.col("records")).alias("count_agrees"),
    )
