"""Declarations and contracts paired with deliveries.

A delivery's candidate declarations are the sender's rows naming its exact
file name; when there are none, the object-level rows (no file name) for its
logical object.  Candidates are folded per key *before* they meet the
deliveries -- one aggregate per file name and one per object -- so a busy
object never multiplies its declarations by its deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.deliveries import delivery_measures, valid_deliveries

DECLARED_FIGURES = ["declared_count", "declared_balance", "declared_size", "arrival_time"]
CONTRACT_FIGURES = [
    "balance_column",
    "min_rows",
    "max_rows",
    "expected_size",
    "expected_time",
    "buffer_minutes",
]


def _fold_declarations(declared: DataFrame, key: str, distinct_figures: bool = False) -> DataFrame:
    """Per key: number of candidates, the chosen row and, when asked,
    distinct figures (a costlier aggregate, needed only to show conflicts).

    The chosen row has the latest arrival, then the largest count, balance
    and size; nulls lose every comparison (they sort lowest in ``max``)."""
    chosen = F.max(
        F.struct(
            F.col("arrival_time"),
            F.col("declared_count"),
            F.col("declared_balance"),
            F.col("declared_size"),
        )
    )
    if distinct_figures:
        extra = [
            F.count_distinct("declared_count").alias("distinct_counts"),
            F.count_distinct("declared_balance").alias("distinct_balances"),
            F.count_distinct("declared_size").alias("distinct_sizes"),
        ]
    else:
        extra = [F.lit(None).cast("bigint").alias(c) for c in ("distinct_counts", "distinct_balances", "distinct_sizes")]
    return declared.groupBy(key).agg(F.count(F.lit(1)).alias("declarations"), chosen.alias("chosen"), *extra)


def chosen_contracts(contracts: DataFrame) -> DataFrame:
    """One contract per object: the first by ascending buffer, min rows, max
    rows, expected size and expected time, nulls last."""
    order = []
    for c in ["buffer_minutes", "min_rows", "max_rows", "expected_size", "expected_time"]:
        order += [F.col(c).isNull(), F.col(c)]
    first = F.min(F.struct(*order, F.col("balance_column")).alias("k"))
    folded = contracts.groupBy("object_name").agg(first.alias("k"), F.count(F.lit(1)).alias("contracts"))
    return folded.select(
        "object_name",
        "contracts",
        *[F.col(f"k.{c}").alias(c) for c in CONTRACT_FIGURES],
    )


def fold_declarations(declared: DataFrame, distinct_figures: bool = False) -> tuple[DataFrame, DataFrame]:
    """Declarations folded per exact file name and, for rows naming no file,
    per object name: (by_name keyed ``delivery``, by_object keyed ``object_name``)."""
    by_name = _fold_declarations(declared.where(F.col("delivery").isNotNull()), "delivery", distinct_figures)
    by_object = _fold_declarations(declared.where(F.col("delivery").isNull()), "object_name", distinct_figures)
    return by_name, by_object


def attach_declarations(deliveries: DataFrame, by_name: DataFrame, by_object: DataFrame) -> DataFrame:
    """Per delivery (``file_id``, ``file_name``, ``object_name``): the folded
    candidates by exact file name or, when there are none, by object name."""
    d = deliveries.alias("d")
    joined = d.join(
        by_name.alias("n"), F.col("d.file_name") == F.col("n.delivery"), "left"
    ).join(by_object.alias("o"), F.col("d.object_name") == F.col("o.object_name"), "left")
    use_name = F.col("n.delivery").isNotNull()

    def pick(c: str):
        return F.when(use_name, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}"))

    return joined.select(
        "d.*",
        F.coalesce(pick("declarations"), F.lit(0)).cast("bigint").alias("declarations"),
        pick("distinct_counts").alias("distinct_counts"),
        pick("distinct_balances").alias("distinct_balances"),
        pick("distinct_sizes").alias("distinct_sizes"),
        *[pick("chosen")[c].alias(c) for c in DECLARED_FIGURES],
    )


def declaration_candidates(deliveries: DataFrame, declared: DataFrame, distinct_figures: bool = False) -> DataFrame:
    """Per delivery (``file_id``, ``file_name``, ``object_name``): the folded
    candidate declarations, by exact file name or else by object name."""
    by_name, by_object = fold_declarations(declared, distinct_figures)
    return attach_declarations(deliveries, by_name, by_object)


def with_contracts(cand: DataFrame, contracts: DataFrame) -> DataFrame:
    """Attach the chosen contract and the match flags."""
    con = chosen_contracts(contracts)
    out = cand.join(con.drop("contracts").withColumn("contract_match", F.lit(True)), "object_name", "left")
    return out.withColumns(
        {
            "declared_match": F.col("declarations") > 0,
            "contract_match": F.coalesce(F.col("contract_match"), F.lit(False)),
        }
    )


def with_expectations(deliveries: DataFrame, declared: DataFrame, contracts: DataFrame) -> DataFrame:
    """Deliveries with their chosen declaration and contract figures."""
    return with_contracts(declaration_candidates(deliveries, declared), contracts)


def object_expectations(landed_files: DataFrame, declared: DataFrame, contracts: DataFrame) -> DataFrame:
    """Every valid delivery paired with its chosen declaration and contract."""
    deliveries = valid_deliveries(landed_files).select("file_id", "file_name", "object_name")
    out = with_expectations(deliveries, declared, contracts)
    return out.select(
        "file_id",
        "object_name",
        "declared_match",
        "declarations",
        "declared_count",
        "declared_balance",
        "declared_size",
        "arrival_time",
        "contract_match",
        *CONTRACT_FIGURES,
    )


def missing_objects(landed_files: DataFrame, contracts: DataFrame) -> DataFrame:
    """Distinct contracted object names that no valid delivery has."""
    delivered = valid_deliveries(landed_files).select("object_name")
    return contracts.select("object_name").distinct().join(delivered, "object_name", "left_anti")


# What a delivery's records are measured by, with the columns' types.
MEASURES = {
    "records": "bigint",
    "distinct_records": "bigint",
    "exact_total": "decimal(38,6)",
    "balance": "bigint",
    "written_total": "decimal(38,6)",
    "written_balance": "bigint",
}


def delivery_manifest(
    landed_files: DataFrame,
    staff_rows: DataFrame,
    text_lines: DataFrame,
    declared: DataFrame,
    contracts: DataFrame,
    balance_column: str = "salary",
    with_distinct: bool = True,
    with_measures: bool = True,
) -> DataFrame:
    """The table every rule reads: one row per valid delivery (measures null
    for unsupported formats) plus one row per contracted object that never
    delivered, with its chosen declaration and contract.  ``with_distinct``
    adds the measures over distinct records that rules 8 and 9 compare;
    without ``with_measures`` all measures are null and no record is read.

    Extra columns beyond the published manifest (``declared_size``,
    ``expected_size``, ``distinct_records``, ``written_balance``, ``stamp``,
    ...) feed the rules."""
    measured = None
    if with_measures:
        measured = delivery_measures(landed_files, staff_rows, text_lines, balance_column, with_distinct=with_distinct)
    return expected_deliveries(landed_files, measured, declared, contracts)


def expected_deliveries(
    landed_files: DataFrame, measured: DataFrame | None, declared: DataFrame, contracts: DataFrame
) -> DataFrame:
    """The manifest of deliveries that :func:`delivery_measures` has measured,
    wherever their records lie; without ``measured`` all measures are null."""
    delivered = valid_deliveries(landed_files).select(
        "file_id", "file_name", "object_name", "format", "source", "stamp", "partition_path"
    )
    if measured is not None:
        delivered = delivered.join(measured.select("file_id", *MEASURES), "file_id", "left")
    else:
        delivered = delivered.withColumns({name: F.lit(None).cast(kind) for name, kind in MEASURES.items()})
    absent = missing_objects(landed_files, contracts)
    rows = delivered.unionByName(absent, allowMissingColumns=True)
    return with_expectations(rows, declared, contracts)


MANIFEST_COLUMNS = [
    "object_name",
    "file_id",
    "file_name",
    "format",
    "records",
    "balance",
    "declared_count",
    "declared_balance",
    "arrival_time",
    "min_rows",
    "max_rows",
    "expected_time",
    "buffer_minutes",
]


def conflicting_declarations(landed_files: DataFrame, declared: DataFrame) -> DataFrame:
    """Deliveries with at least two candidate declarations: how they differ
    and which one wins."""
    deliveries = valid_deliveries(landed_files).select("file_id", "file_name", "object_name")
    cand = declaration_candidates(deliveries, declared, distinct_figures=True)
    return cand.where(F.col("declarations") >= 2).select(
        "file_id",
        "file_name",
        "declarations",
        "distinct_counts",
        "distinct_balances",
        "distinct_sizes",
        F.col("declared_count").alias("chosen_count"),
        F.col("arrival_time").alias("chosen_arrival"),
    )


def undeclared_deliveries(landed_files: DataFrame, declared: DataFrame) -> DataFrame:
    """Landed deliveries nobody declared, and declared deliveries that never landed."""
    deliveries = valid_deliveries(landed_files).select("file_id", "file_name", "object_name")
    cand = declaration_candidates(deliveries, declared)
    undeclared = cand.where(F.col("declarations") == 0).select(
        F.lit("Undeclared").alias("kind"), F.col("file_name").alias("name"), "object_name"
    )
    named = declared.where(F.col("delivery").isNotNull()).groupBy("delivery").agg(
        F.min("object_name").alias("object_name")
    )
    unlanded = named.join(
        deliveries.select(F.col("file_name").alias("delivery")).distinct(), "delivery", "left_anti"
    ).select(F.lit("Unlanded").alias("kind"), F.col("delivery").alias("name"), "object_name")
    return undeclared.unionByName(unlanded)


def missing_expected_objects(landed_files: DataFrame, declared: DataFrame, contracts: DataFrame) -> DataFrame:
    """Contracted objects that never delivered a valid file, with what senders
    declared for them anyway."""
    absent = missing_objects(landed_files, contracts)
    decl = declared.groupBy("object_name").agg(
        F.count(F.lit(1)).alias("declarations"), F.max("arrival_time").alias("last_declared_arrival")
    )
    return absent.join(decl, "object_name", "left").select(
        "object_name",
        F.coalesce("declarations", F.lit(0)).cast("bigint").alias("declarations"),
        "last_declared_arrival",
    )
