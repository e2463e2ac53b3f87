"""Frequent medicine combinations and their readmission rates with and without a dose change."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from wardsight.functions.literals import literal_array
from wardsight.functions.measures import total
from wardsight.functions.values import is_readmitted_within_30_days
from wardsight.operators.joins import LookupTable, union_by_name
from wardsight.schemas import MEDICINE_COLUMNS
from wardsight.sources.workspace import materialize

_CHANGED_DOSES = ("Up", "Down")
_GIVEN_DOSES = ("Steady", *_CHANGED_DOSES)


def _has_any_bit(mask_col: str, bits: Column | int) -> Column:
    return F.col(mask_col).bitwiseAND(bits) != 0


def _extend_itemsets(candidates: DataFrame, bits: Sequence[int]) -> DataFrame:
    """Generate the next level of candidates by extending each itemset with each medicine in its ``given`` bitmask.

    Only bits above the added one remain in the masks, so an itemset is never generated in more than one order.
    """
    bit = F.col("bit")
    return (
        candidates.withColumn(
            "bit",
            F.explode(
                F.filter(
                    literal_array(bits, LongType()), lambda x: _has_any_bit("given", x)
                )
            ),
        )
        .groupBy(
            (F.col("members") + bit).alias("members"),
            (F.col("is_changed") | _has_any_bit("changed", bit)).alias("is_changed"),
            *(
                F.col(mask_col).bitwiseAND(-2 * bit).alias(mask_col)
                for mask_col in ("given", "changed")
            ),
        )
        .agg(F.sum("visits").alias("visits"), F.sum("readmits").alias("readmits"))
    )


def compute_combination_risks(
    raw: DataFrame, min_visits: int = 100, medicines: Sequence[str] = MEDICINE_COLUMNS
) -> DataFrame:
    """Compute 30-day readmission rates, overall and by dose change, for each frequent medicine combination.

    A combination is frequent if it appears in at least ``min_visits`` rows. The raw layer is scanned once and
    aggregated by dose bitmasks. Only frequent itemsets are then extended, one medicine per iteration (Apriori
    pruning), so a row with many medicines is not expanded into all of its subsets.
    """
    bits = {name: 1 << index for index, name in enumerate(sorted(medicines))}

    def build_dose_mask(doses: Sequence[str]) -> Column:
        return sum(
            F.when(F.trim(name).isin(*doses), bit).otherwise(0).cast("long")
            for name, bit in bits.items()
        )

    candidates = (
        raw.groupBy(
            build_dose_mask(_GIVEN_DOSES).alias("given"),
            build_dose_mask(_CHANGED_DOSES).alias("changed"),
        )
        .agg(
            F.count("*").alias("visits"),
            F.count_if(is_readmitted_within_30_days()).alias("readmits"),
        )
        .withColumns({"members": F.lit(0), "is_changed": F.lit(False)})
    )
    levels = []
    while not levels or levels[-1].facts["sets"]:
        candidates = materialize(_extend_itemsets(candidates, list(bits.values())))
        itemsets = candidates.groupBy("members").agg(
            *(total(name).alias(f"total_{name}") for name in ("visits", "readmits")),
            *(
                total(name, F.col("is_changed")).alias(f"changed_{name}")
                for name in ("visits", "readmits")
            ),
        )
        levels.append(
            LookupTable(
                itemsets.filter(F.col("total_visits") >= min_visits),
                "members",
                sets=F.count("*"),
            )
        )
        candidates = levels[-1].join(candidates, "semi")

    steady_visits, steady_readmits = (
        F.expr(f"total_{name} - changed_{name}") for name in ("visits", "readmits")
    )
    return union_by_name(frequent_itemsets.rows for frequent_itemsets in levels).select(
        F.concat_ws(
            "+",
            *(F.when(_has_any_bit("members", bit), name) for name, bit in bits.items()),
        ).alias("medicines"),
        "total_visits",
        "changed_visits",
        (F.try_divide("total_readmits", "total_visits") * 100).alias(
            "readmit_30_day_rate_pct"
        ),
        (F.try_divide("changed_readmits", "changed_visits") * 100).alias(
            "changed_rate_pct"
        ),
        (F.try_divide(steady_readmits, steady_visits) * 100).alias("steady_rate_pct"),
    )
