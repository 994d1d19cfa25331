"""Distributed running totals over ordered values, and the exact statistics built on them.

Exact AUC, ROC and precision-recall curves and exact medians all need, for each distinct value
of a group, how many observations lie below it. A window ordered over a whole group would put
the group in one task, and a group may hold a third of all rows. Instead:

1. observations collapse to counts per (group, distinct value), with partial aggregation
   before the shuffle;
2. the distinct values are range-partitioned, and running totals are computed per range in
   parallel;
3. per-range totals (one row per group and range) give each range its offset, which is joined
   back.

Only step 3 orders a whole group, and it sees one row per range, never data rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.operators.reuse import shared

DEFAULT_BUCKETS = None
_ALL = "_all_rows"


def _grouped(df: DataFrame, group_cols):
    """Grouping columns, with a constant one standing in when none is given."""
    if group_cols:
        return df, list(group_cols)
    return df.withColumn(_ALL, F.lit(0)), [_ALL]


def _ungrouped(df: DataFrame, group_cols):
    return df if group_cols else df.drop(_ALL)


def running_totals(counts: DataFrame, group_cols: list, value_col: str, sum_cols: list,
                   buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Add `cum_<c>`: the sum of `c` over rows of the group with value <= this row's value.

    `counts` must hold one row per (group, value); the value must not be NULL. Rows are dealt to
    value ranges of similar size, `buckets` of them or as many as the session's shuffle
    partitions, and stored with their range number, since a range partitioning is sampled anew
    each time it is computed.
    """
    if not group_cols:
        counts, g = _grouped(counts, group_cols)
        return _ungrouped(running_totals(counts, g, value_col, sum_cols, buckets), group_cols)
    g = list(group_cols)
    order = [*g, value_col]
    ranged = counts.repartitionByRange(buckets, *order) if buckets else counts.repartitionByRange(*order)
    ranged = shared(ranged.withColumn("_range", F.spark_partition_id()))
    in_range = Window.partitionBy(*g, "_range").orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*g).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*g, "_range").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    offsets = totals.select(*[F.col(c).alias(f"_g_{c}") for c in g], F.col("_range").alias("_r"), *[
        F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols])
    same = F.col("_range") == F.col("_r")
    for c in g:
        same = same & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    out = ranged.withColumns({f"_in_{c}": F.sum(c).over(in_range) for c in sum_cols}).join(offsets, same)
    return out.select(*counts.columns, *[
        (F.col(f"_off_{c}") + F.col(f"_in_{c}")).alias(f"cum_{c}") for c in sum_cols])


def class_counts(df: DataFrame, group_cols: list, score_col: str, label_col: str) -> DataFrame:
    """Positives and negatives per (group, distinct score)."""
    return df.groupBy(*group_cols, score_col).agg(
        F.count_if(F.col(label_col) == 1).alias("pos"),
        F.count_if(F.col(label_col) == 0).alias("neg"))


def score_ladder(df: DataFrame, group_cols: list, score_col: str, label_col: str,
                 buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Per (group, distinct score): counts, ascending running counts and group totals."""
    df, g = _grouped(df, group_cols)
    counts = class_counts(df, g, score_col, label_col)
    ladder = running_totals(counts, g, score_col, ["pos", "neg"], buckets)
    totals = counts.groupBy(*g).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return _ungrouped(ladder.join(totals, g, "inner"), group_cols)


def exact_auc(df: DataFrame, group_cols: list, score_col: str, label_col: str,
              out: str = "roc_auc", buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Area under the ROC curve per group: share of (positive, negative) pairs ranked right.

    Ties count half. NULL when the group lacks a class.
    """
    df, g = _grouped(df, group_cols)
    ladder = score_ladder(df, g, score_col, label_col, buckets)
    neg_below = F.col("cum_neg") - F.col("neg")
    agg = ladder.groupBy(*g).agg(
        F.sum(F.col("pos").cast("double") * (neg_below + 0.5 * F.col("neg"))).alias("_u"),
        F.first("P").alias("P"), F.first("N").alias("N"))
    return agg.select(*group_cols, F.when((F.col("P") > 0) & (F.col("N") > 0),
                                          F.col("_u") / (F.col("P").cast("double") * F.col("N"))).alias(out))


def threshold_table(df: DataFrame, group_cols: list, score_col: str, label_col: str,
                    buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Per (group, distinct score t): true and false positives when scores >= t are positive."""
    ladder = score_ladder(df, group_cols, score_col, label_col, buckets)
    return ladder.select(
        *group_cols, F.col(score_col).alias("threshold"),
        (F.col("P") - F.col("cum_pos") + F.col("pos")).alias("tp"),
        (F.col("N") - F.col("cum_neg") + F.col("neg")).alias("fp"),
        "P", "N")


def exact_median(df: DataFrame, group_cols: list, value_col: str, out: str = "median",
                 buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Exact median per group; the two middle values are averaged for an even count.

    NULL values are ignored; a group without values is absent.
    """
    df, g = _grouped(df, group_cols)
    counts = (df.filter(F.col(value_col).isNotNull())
              .groupBy(*g, value_col).agg(F.count(F.lit(1)).alias("n")))
    ladder = running_totals(counts, g, value_col, ["n"], buckets)
    totals = counts.groupBy(*g).agg(F.sum("n").alias("_total"))
    ladder = ladder.join(totals, g, "inner")
    k1 = F.floor((F.col("_total") + 1) / 2)
    k2 = F.floor(F.col("_total") / 2) + 1
    med = ladder.groupBy(*g).agg(
        F.min(F.when(F.col("cum_n") >= k1, F.col(value_col))).alias("_m1"),
        F.min(F.when(F.col("cum_n") >= k2, F.col(value_col))).alias("_m2"))
    return med.select(*group_cols, ((F.col("_m1") + F.col("_m2")) / 2).alias(out))


def smallest_k(df: DataFrame, group_cols: list, value_col: str, k: int, out: str = "samples",
               buckets: int = 64) -> DataFrame:
    """The k smallest distinct values per group, ascending, as an array.

    Exact and bounded: each (group, hash bucket) keeps its own k smallest in parallel, and only
    those `k * buckets` candidates per group are gathered for the final pick.
    """
    df, g = _grouped(df, group_cols)
    vals = df.select(*g, value_col).filter(F.col(value_col).isNotNull()).distinct()
    part = Window.partitionBy(*g, F.pmod(F.hash(value_col), F.lit(buckets))).orderBy(value_col)
    cand = vals.withColumn("_r", F.row_number().over(part)).filter(F.col("_r") <= k)
    res = cand.groupBy(*g).agg(F.slice(F.sort_array(F.collect_list(value_col)), 1, k).alias(out))
    return _ungrouped(res, group_cols)


def auc_and_median(df: DataFrame, group_cols: list, score_col: str, label_col: str,
                   auc_out: str = "roc_auc", median_out: str = "median",
                   buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Exact AUC and exact median of the score per group, from one shared ladder of counts."""
    df, g = _grouped(df.filter(F.col(score_col).isNotNull()), group_cols)
    ladder = score_ladder(df, g, score_col, label_col, buckets)
    n = F.col("P") + F.col("N")
    cum = F.col("cum_pos") + F.col("cum_neg")
    k1 = F.floor((n + 1) / 2)
    k2 = F.floor(n / 2) + 1
    agg = ladder.groupBy(*g).agg(
        F.sum(F.col("pos").cast("double") * (F.col("cum_neg") - F.col("neg") + 0.5 * F.col("neg"))).alias("_u"),
        F.first("P").alias("P"), F.first("N").alias("N"),
        F.min(F.when(cum >= k1, F.col(score_col))).alias("_m1"),
        F.min(F.when(cum >= k2, F.col(score_col))).alias("_m2"))
    out = agg.select(*g, F.when((F.col("P") > 0) & (F.col("N") > 0),
                                F.col("_u") / (F.col("P").cast("double") * F.col("N"))).alias(auc_out),
                     ((F.col("_m1") + F.col("_m2")) / 2).alias(median_out))
    return _ungrouped(out, group_cols)
