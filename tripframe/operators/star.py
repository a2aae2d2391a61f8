"""Typed trips as a star: one fact table and its status, vehicle, payment and place
dimensions.

Spellings that differ only by case, outer white space or Unicode composition are one
member of a dimension, named by its most frequent spelling. Pickup and drop share the
place dimension. A missing value is a member of its own without a name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripframe.operators.cleaning import surrogate_key
from tripframe.operators.quality import normalized_name, remove_repeated_loads
from tripframe.sources.storage import materialize

#: Dimensions, and the trips column behind each key of the fact table.
DIMENSIONS = {
    "status": {"status": "booking_status"},
    "vehicle": {"vehicle": "vehicle_type"},
    "payment": {"payment": "payment_method"},
    "place": {"pickup": "pickup_location", "drop": "drop_location"},
}

#: Columns that facts keep as they are, before and after their keys.
DETAILS = ["id", "date", "time", "customer_id"]
FIGURES = [
    "driver_time_accept",
    "passenger_time_boarding",
    "booking_value",
    "ride_distance",
    "driver_ratings",
    "customer_rating",
]


def spellings(trips: DataFrame, columns: list[str]) -> DataFrame:
    """Every exact ``spelling`` in these columns with the ``key`` and ``name`` of its
    member. Values are counted before anything else, so a value that most trips have
    is one row from then on."""
    pooled = trips.select(F.explode(F.array(*columns)).alias("spelling"))
    counted = pooled.groupBy("spelling").agg(F.count(F.lit(1)).alias("n"))
    formed = counted.withColumn("form", normalized_name("spelling"))
    usual = Window.partitionBy("form").orderBy(F.desc("n"), F.asc("spelling"))
    named = materialize(formed.select("spelling", "form", F.first("spelling").over(usual).alias("name")))
    members = surrogate_key(named.select("form").distinct(), ["form"], id_col="key")
    same = named["form"].eqNullSafe(members["form"])
    return materialize(named.join(members, same).select("spelling", "key", "name"))


def star_schema(trips: DataFrame) -> dict[str, DataFrame]:
    """Write the tables ``facts``, ``status``, ``vehicle``, ``payment`` and ``place``.

    Trips that a repeated load wrote twice count once. Facts refer to their members by
    ``<role>_key``; a dimension has one row per member, with its ``key`` and ``name``."""
    facts = materialize(remove_repeated_loads(trips))
    tables = {}
    for dimension, roles in DIMENSIONS.items():
        known = spellings(facts, list(roles.values()))
        tables[dimension] = materialize(known.select("key", "name").distinct(), dimension)
        for role, column in roles.items():
            keys = known.select(F.col("spelling").alias("__spelling"), F.col("key").alias(f"{role}_key"))
            facts = facts.join(keys, F.col(column).eqNullSafe(F.col("__spelling")), "left").drop("__spelling")
    keys = [f"{role}_key" for roles in DIMENSIONS.values() for role in roles]
    return tables | {"facts": materialize(facts.select(*DETAILS, *keys, *FIGURES), "facts")}


def named_facts(tables: dict[str, DataFrame]) -> DataFrame:
    """Facts with the names of their members beside the keys."""
    found, columns = tables["facts"], []
    for dimension, roles in DIMENSIONS.items():
        for role in roles:
            members = tables[dimension].select(
                F.col("key").alias(f"{role}_key"), F.col("name").alias(f"{role}_name")
            )
            found = found.join(members, f"{role}_key")
            columns += members.columns
    return found.select(*DETAILS, *columns, *FIGURES)
