"""Who is who: ids that belong to one person, and groups large enough to hide one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.operators.graph import connected_components
from loanlens.operators.reuse import shared


def repaired_id(raw: str = "Customer_ID") -> Column:
    """The customer id behind a damaged spelling (`cus0x1F`, ` CUS_0x1f`), or the raw text if there is none."""
    bare = F.regexp_replace(raw, r"[\s_]", "")
    return F.when(bare.rlike("^[Cc][Uu][Ss]0[Xx][0-9A-Fa-f]+$"),
                  F.concat(F.lit("CUS_0x"), F.lower(F.substring(bare, 6, 1 << 30)))).otherwise(F.col(raw))


def linked_persons(ids: DataFrame, attributes: DataFrame) -> DataFrame:
    """`ids` (raw `Customer_ID`, `rows`) with `person_id`, the person's least repaired id, and `person_ids`.

    Ids belong together when their repaired forms are equal, or through chains of attribute rows with the
    same social security number and name. Each such pair links its ids to the least of them, so a pair
    that many ids share gives one link an id.
    """
    number = F.regexp_replace("SSN", r"[-\s]", "")
    name = F.lower(F.regexp_replace("Name", r"^\s+|\s+$", ""))
    known = shared(attributes.select(repaired_id().alias("id"), number.alias("number"), name.alias("name"))
                   .where(F.col("number").rlike("^[0-9]{9}$") & (F.col("name") != "")).distinct())
    least = known.groupBy("number", "name").agg(F.min("id").alias("least"))
    persons = connected_components(known.join(least, ["number", "name"]).select("id", "least"))
    ids = ids.withColumn("node", repaired_id()).join(persons, "node", "left").select(
        "Customer_ID", F.coalesce("component", "node").alias("person_id"), "rows")
    ids = shared(ids)
    sizes = ids.groupBy("person_id").agg(F.count(F.lit(1)).alias("person_ids"))
    return ids.join(sizes, "person_id").select("Customer_ID", "person_id", "person_ids", "rows")


def publishable_traits(people: DataFrame, person: str, traits: list[str], least: int = 10) -> DataFrame:
    """What may be published of every combination of `traits` that at least `least` persons can share.

    Combinations with fewer persons give up their last trait, shown as `*`, and are grouped again, and so on up
    to the first trait. Returns the `traits` and, as `public_<trait>`, what to show instead; combinations that
    stay too small have no row. Traits must not be NULL.
    """
    left, levels = shared(people.select(person, *traits).distinct()), []
    for kept in range(len(traits), 0, -1):
        shown = traits[:kept]
        large = left.groupBy(*shown).agg(F.count_distinct(person).alias("persons")).where(F.col("persons") >= least).select(*shown)
        levels.append(left.join(large, shown, "left_semi").select(*traits, *[
            (F.col(t) if t in shown else F.lit("*")).alias(f"public_{t}") for t in traits]).distinct())
        left = shared(left.join(large, shown, "left_anti"))
    return reduce(DataFrame.unionAll, levels)
