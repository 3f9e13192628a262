"""Association rule mining for defect codes that occur on the same vehicles.

Frequent itemsets are grown one code at a time, as in Apriori: only frequent itemsets are extended, and vehicles
with the same remaining codes are merged into one weighted row at every step. FP-growth in Spark ML has no limit
on itemset size, so two vehicles with dozens of codes in common would make it enumerate billions of itemsets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegauge.functions.measures import is_known_defect, sum_or_zero, sum_columns
from linegauge.operators.lookup import lookup
from linegauge.operators.rows import union_by_name
from linegauge.sources.scratch import materialize

_LARGEST_SET = 3


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    """Emit one row per code in the sorted ``rest``, appending it to ``codes`` and leaving later codes in ``rest``."""
    exploded = prefixes.select(
        "codes", "rest", "cars", F.posexplode("rest").alias("index", "code")
    )
    suffix = F.slice("rest", F.col("index") + 2, F.array_size("rest"))
    return exploded.select(
        F.array_append("codes", F.col("code")).alias("codes"),
        suffix.alias("rest"),
        "cars",
    )


def find_frequent_itemsets(baskets: DataFrame, min_cars: int) -> DataFrame:
    """Return itemsets of up to three ``codes`` with support of at least ``min_cars`` in the weighted ``baskets``."""
    prefixes = baskets.select(
        F.array().cast("array<string>").alias("codes"),
        F.col("codes").alias("rest"),
        "cars",
    )
    levels = []
    for size in range(1, _LARGEST_SET + 1):
        candidates = _extend_itemsets(prefixes)
        frequent = (
            candidates.groupBy("codes")
            .agg(*sum_columns("cars"))
            .filter(F.col("cars") >= min_cars)
        )
        levels.append(materialize(frequent))
        if size < _LARGEST_SET:
            pruned = lookup(
                candidates.filter(F.array_size("rest") > 0),
                levels[-1].select("codes"),
                "codes",
                "left_semi",
            )
            prefixes = pruned.groupBy("codes", "rest").agg(*sum_columns("cars"))
    return union_by_name(levels)


def association_rules(
    log: DataFrame, min_cars: int = 2, support_denominator: int = 1000
) -> DataFrame:
    """Return association rules from one or two known defect codes to another, with confidence and lift.

    An itemset is frequent if it occurs on at least ``min_cars`` vehicles and on at least
    ``1 / support_denominator`` of the vehicles with known defects.
    """
    baskets = materialize(
        log.filter(F.col("vin").isNotNull() & is_known_defect())
        .groupBy("vin")
        .agg(F.sort_array(F.collect_set("defect_id")).alias("codes"))
        .groupBy("codes")
        .agg(F.count("*").alias("cars"))
    )
    total_cars = baskets.agg(sum_or_zero("cars")).first()[0]
    frequent = find_frequent_itemsets(
        baskets, max(min_cars, -(-total_cars // support_denominator))
    )

    rules = frequent.filter(F.array_size("codes") > 1).withColumn(
        "code", F.explode("codes")
    )
    rules = rules.select(
        F.array_remove("codes", F.col("code")).alias("given"),
        F.array("code").alias("then"),
        "cars",
    )
    for side in ("given", "then"):
        rules = lookup(rules, frequent.toDF(side, f"{side}_cars"), side)
    confidence = F.col("cars") / F.col("given_cars")
    return rules.select(
        F.get("given", 0).alias("antecedent_1"),
        F.get("given", 1).alias("antecedent_2"),
        F.get("then", 0).alias("consequent"),
        "cars",
        confidence.alias("confidence"),
        (confidence * total_cars / F.col("then_cars")).alias("lift"),
    )
