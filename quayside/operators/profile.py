"""Data profiles as Spark aggregations.

Every profile is a table: overview per delivery, per-column statistics,
numeric moments and quantiles, most frequent values, histograms and
correlations.  Wide statistics are computed by unpivoting columns into
(column_name, value) rows and folding them in two stages -- first per value,
then per column -- so a column with billions of distinct values never lands
in a single task, and a frequent placeholder value is pre-counted map-side.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.deliveries import counted_values, distinct_records
from quayside.schemas import STAFF_PAYLOAD

NUMERIC_PROBABILITIES = [0.25, 0.5, 0.75]


def _unpivot(df: DataFrame, ids: list[str], columns: list[str]) -> DataFrame:
    """(ids..., column_name, value) with every column's value as text."""
    return df.select(
        *ids,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("kv"),
    ).select(*ids, "kv.column_name", "kv.value")


def profile_overview(
    curated: DataFrame, deliveries: DataFrame, columns: list[str] = STAFF_PAYLOAD, total_of: Column | None = None
) -> DataFrame:
    """Per curated delivery (including empty ones listed in ``deliveries``):
    rows, columns, missing cells and duplicate rows that remain.  With
    ``total_of`` also the ``total`` of that value over all rows."""
    per_row = distinct_records(curated, ["file_id", *columns])
    missing = sum((F.col(c).isNull().cast("long") for c in columns), F.lit(0).cast("long"))
    folded = per_row.groupBy("file_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(missing * F.col("copies")).alias("missing_cells"),
        F.sum((F.lit(0) if total_of is None else total_of) * F.col("copies").cast("decimal(20,0)")).alias("total"),
    )
    out = deliveries.select("file_id").distinct().join(folded, "file_id", "left")
    rows = F.coalesce("rows", F.lit(0)).cast("bigint")
    cells = F.coalesce("missing_cells", F.lit(0)).cast("bigint")
    return out.select(
        "file_id",
        rows.alias("rows"),
        F.lit(len(columns)).alias("columns"),
        cells.alias("missing_cells"),
        F.when(rows > 0, cells / (F.lit(len(columns)) * rows)).alias("missing_share"),
        (rows - F.coalesce("distinct_rows", F.lit(0))).cast("bigint").alias("duplicate_rows"),
        *([] if total_of is None else [F.coalesce("total", F.lit(0)).cast("decimal(38,6)").alias("total")]),
    )


def profile_columns(curated: DataFrame, columns: list[str] = STAFF_PAYLOAD) -> DataFrame:
    """Per delivery and column: nulls, exact distinct values, extremes in
    code-point order, text lengths and constant / unique flags."""
    # Columns go by their number, as each value is sent with it.
    cells = curated.select("file_id", F.posexplode(F.array(*[F.col(c).cast("string") for c in columns])).alias("column", "value"))
    per_value = counted_values(cells, ["file_id", "column", "value"]).withColumnRenamed("copies", "n")
    length = F.char_length("value")
    folded = per_value.groupBy("file_id", "column").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
    )
    return folded.select(
        "file_id",
        F.get(F.array(*[F.lit(c) for c in columns]), "column").alias("column_name"),
        F.col("nulls").cast("bigint").alias("nulls"),
        "distinct",
        "min_value",
        "max_value",
        F.col("min_length").cast("int").alias("min_length"),
        F.col("max_length").cast("int").alias("max_length"),
        (F.col("distinct") <= 1).alias("is_constant"),
        (F.col("distinct") == F.col("rows")).alias("is_unique"),
    )


def profile_top_values(df: DataFrame, columns: list[str] = STAFF_PAYLOAD, k: int = 5, salt_buckets: int = 64) -> DataFrame:
    """Most frequent non-null values of each column, ties by value.

    Values are counted per (column, value), ranked first inside hash buckets
    of values and then among the bucket winners, so no single task ranks a
    whole column.  Exact, because a value lives in exactly one bucket."""
    total = df.select(F.count(F.lit(1))).scalar()
    cells = _unpivot(df, [], columns).where(F.col("value").isNotNull())
    counts = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col("value").asc()]
    bucket = F.pmod(F.xxhash64("value"), F.lit(salt_buckets))
    local = counts.withColumn("b", bucket).withColumn(
        "r", F.row_number().over(Window.partitionBy("column_name", "b").orderBy(*order))
    ).where(F.col("r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("column_name").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "column_name",
        F.col("rank").cast("int").alias("rank"),
        "value",
        "count",
        (F.col("count") / total).alias("share"),
    )


def profile_histogram(values: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of a numeric column with empty bins shown.

    The bounds are scalar subqueries; a value goes to bin
    ``floor((v - lo) * bins / (hi - lo)) + 1``, the greatest into the last."""
    v = values.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    lo = v.select(F.min("v")).scalar()
    hi = v.select(F.max("v")).scalar()
    width = hi - lo
    raw_bin = F.when(width == 0, F.lit(1)).otherwise(
        F.floor((F.col("v") - lo) * F.lit(bins) / width).cast("int") + 1
    )
    counts = v.select(F.least(raw_bin, F.lit(bins)).alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    spark = values.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    lo_d, width_d = lo.cast("double"), width.cast("double") / F.lit(bins)
    out = grid.join(counts, "bin", "left").select(
        "bin",
        (lo_d + (F.col("bin") - 1) * width_d).alias("bin_lo"),
        (lo_d + F.col("bin") * width_d).alias("bin_hi"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        lo.alias("_lo"),
    )
    return out.where(F.col("_lo").isNotNull()).drop("_lo")


def profile_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Sample Pearson correlation of each column pair, null when fewer than
    two complete rows or a constant column."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        x, y = F.col(b).cast("double"), F.col(a).cast("double")
        aggs += [
            F.regr_count(y, x).alias(f"n{i}"),
            F.regr_sxy(y, x).alias(f"sxy{i}"),
            F.regr_sxx(y, x).alias(f"sxx{i}"),
            F.regr_syy(y, x).alias(f"syy{i}"),
        ]
    wide = df.agg(*aggs)
    rows = []
    for i, (a, b) in enumerate(pairs):
        n = F.col(f"n{i}")
        denom = F.sqrt(F.col(f"sxx{i}") * F.col(f"syy{i}"))
        pearson = F.when((n >= 2) & (denom > 0), F.col(f"sxy{i}") / denom)
        rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), n.cast("bigint").alias("n"), pearson.alias("pearson")))
    return wide.select(F.inline(F.array(*rows)))


def exact_quantiles(values: DataFrame, column: str, probabilities: list[float], buckets: int = 1024) -> dict:
    """Exact quantiles by linear interpolation at position ``(n - 1) * p``.

    Distributed selection: approximate quantiles cut the values into about
    ``buckets`` ordered buckets; only bucket counts (bounded by ``buckets``)
    reach the driver, and only the few buckets holding a wanted rank are
    sorted, each holding roughly ``n / buckets`` distinct values.
    Returns ``{p: value}`` (``None`` when there are no values)."""
    from pyspark.ml.feature import Bucketizer

    v = values.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    n = v.count()
    if n == 0:
        return {p: None for p in probabilities}
    grid = [j / buckets for j in range(1, buckets)]
    bounds = v.select(F.percentile_approx(F.col("v").cast("double"), grid, 10 * buckets)).first()[0]
    splits = [float("-inf")] + sorted(set(bounds)) + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="vd", outputCol="bucket").transform(
        v.withColumn("vd", F.col("v").cast("double"))
    )
    sizes = sorted((int(r["bucket"]), int(r["n"])) for r in bucketed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).collect())
    starts, acc = [], 0
    for _, size in sizes:
        starts.append(acc)
        acc += size
    wanted = {}
    for p in probabilities:
        pos = (n - 1) * p
        for idx in {int(pos // 1), int(-(-pos // 1))}:
            i = bisect_right(starts, idx) - 1
            wanted[idx] = (sizes[i][0], idx - starts[i])
    targets = sorted({b for b, _ in wanted.values()})
    per_value = bucketed.where(F.col("bucket").isin(targets)).groupBy("bucket", "v").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("bucket").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_value.withColumn("upto", F.sum("c").over(w))
    local = [(b, off) for b, off in wanted.values()]
    cond = F.lit(False)
    for b, off in local:
        cond = cond | ((F.col("bucket") == b) & (F.col("upto") > off) & (F.col("upto") - F.col("c") <= off))
    picked = {(int(r["bucket"]), int(r["upto"]), int(r["c"])): r["v"] for r in cum.where(cond).collect()}
    value_at = {}
    for idx, (b, off) in wanted.items():
        for (pb, upto, c), val in picked.items():
            if pb == b and upto - c <= off < upto:
                value_at[idx] = val
    out = {}
    for p in probabilities:
        pos = (n - 1) * p
        lo_i, hi_i = int(pos // 1), int(-(-pos // 1))
        lo_v, hi_v = float(value_at[lo_i]), float(value_at[hi_i])
        out[p] = lo_v + (hi_v - lo_v) * (pos - lo_i)
    return out


def profile_numeric(values: DataFrame, table_name: str, column: str) -> DataFrame:
    """Numeric profile of one column: count, mean, deviation, quartiles,
    zeros, skewness and kurtosis (population moments)."""
    x = F.col(column).cast("double")
    m2 = F.var_pop(x)
    stats = values.agg(
        F.count(x).alias("n"),
        F.count_if(x.isNull()).alias("nulls"),
        F.avg(x).alias("mean"),
        F.when(F.count(x) >= 2, F.stddev_samp(x)).alias("stddev"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        F.count_if(x == 0).alias("zeros"),
        F.when(m2 > 0, F.skewness(x)).alias("skewness"),
        F.when(m2 > 0, F.kurtosis(x)).alias("kurtosis"),
    )
    q = exact_quantiles(values, column, NUMERIC_PROBABILITIES)

    def lit(p: float) -> Column:
        return F.lit(q[p]).cast("double")

    return stats.select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col("n").cast("bigint").alias("n"),
        F.col("nulls").cast("bigint").alias("nulls"),
        "mean",
        "stddev",
        "min",
        lit(0.25).alias("p25"),
        lit(0.5).alias("p50"),
        lit(0.75).alias("p75"),
        "max",
        F.col("zeros").cast("bigint").alias("zeros"),
        "skewness",
        "kurtosis",
    )


def hll_distinct(c: str, lg_k: int = 14) -> Column:
    """Distinct non-null values of ``c`` estimated with a mergeable
    HyperLogLog sketch (relative standard error about 1.04 / sqrt(2^lg_k));
    small cardinalities are counted almost exactly."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(c).cast("string")), lg_k))


def profile_columns_approx(df: DataFrame, columns: list[str], lg_k: int = 14) -> DataFrame:
    """Per column: exact rows and nulls, HyperLogLog distinct estimate."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"nulls{i}"), hll_distinct(c, lg_k).alias(f"d{i}")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("rows").alias("rows"),
            F.col(f"nulls{i}").cast("bigint").alias("nulls"),
            F.coalesce(F.col(f"d{i}"), F.lit(0)).cast("double").alias("approx_distinct"),
        )
        for i, c in enumerate(columns)
    ]
    return wide.select(F.inline(F.array(*rows)))


def approx_quantiles(values: DataFrame, column: str, label: str, probabilities: list[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna; rank error about n / accuracy)."""
    v = F.col(column)
    stats = values.agg(F.count(v).alias("n"), F.percentile_approx(v, probabilities, accuracy).alias("q"))
    rows = [
        F.struct(F.lit(p).cast("double").alias("p"), F.col("q")[i].cast("decimal(18,2)").alias("value"))
        for i, p in enumerate(probabilities)
    ]
    return stats.select(F.lit(label).alias("column_name"), "n", F.inline(F.array(*rows))).select(
        "column_name", "p", "n", "value"
    )
