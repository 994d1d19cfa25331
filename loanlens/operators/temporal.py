"""Point-in-time joins between a loan spine and dated customer tables.

Every join here is an equi-join on the customer key with a date condition as a residual
filter. To keep skewed customers cheap, jobs that reduce the matches (as-of, history
statistics, look-back windows) first collapse the spine to its distinct (customer, date)
pairs: a customer with millions of loans has at most one pair per start month, so the fan-out
and the shuffle for that key stay small. The resolved pairs are then equi-joined back to the
spine; adaptive execution broadcasts them when their measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.dates import parse_date_multi

KEY = "Customer_ID"


def dated_versions(df: DataFrame, date_col: str = "snapshot_date",
                   out: str = "version_date") -> DataFrame:
    """Rows of a customer table with a parseable date, the parsed date in `out`."""
    return df.withColumn(out, parse_date_multi(date_col)).filter(F.col(out).isNotNull())


def _pairs(spine: DataFrame, at: str) -> DataFrame:
    return spine.select(KEY, at).distinct()


def asof_latest(spine: DataFrame, versions: DataFrame, at: str, version_date: str,
                value_cols: list, tiebreak: list | None = None) -> DataFrame:
    """For each spine row, the latest version dated on or before `at` (NULL columns if none).

    Ties on the version date are broken by the greatest `tiebreak` tuple (byte order, NULL
    lowest), so the result is deterministic. Later versions never change a row.
    """
    tiebreak = list(tiebreak if tiebreak is not None else value_cols)
    pairs = _pairs(spine, at)
    v = versions.select(F.col(KEY).alias("_k"), F.col(version_date).alias("_vd"),
                        *[F.col(c) for c in dict.fromkeys(tiebreak + value_cols)])
    matched = pairs.join(v, (pairs[KEY] == v["_k"]) & (v["_vd"] <= pairs[at]), "inner")
    # A value that breaks ties is carried once, as rows can be wide.
    others = [c for c in value_cols if c not in tiebreak]
    best = matched.groupBy(KEY, at).agg(F.max(F.struct("_vd", *tiebreak, *others)).alias("_best"))
    best = best.select(KEY, at, F.col("_best._vd").alias(version_date),
                       *[F.col(f"_best.{c}").alias(c) for c in value_cols])
    return spine.join(best, [KEY, at], "left")


def all_prior_versions(spine: DataFrame, versions: DataFrame, at: str,
                       version_date: str) -> DataFrame:
    """Every version dated on or before `at`, per spine row; spine rows without any are kept.

    The output is the full fan-out by definition. Versions are resolved once per customer and
    date, so a hot customer's loans are spread over as many keys as it has dates.
    """
    pairs, v = _pairs(spine, at), versions.withColumnRenamed(KEY, "_k")
    matched = pairs.join(v, (pairs[KEY] == v["_k"]) & (v[version_date] <= pairs[at])).drop("_k")
    return spine.join(matched, [KEY, at], "left").select(
        *spine.columns, *[c for c in versions.columns if c != KEY])


def window_stats(spine: DataFrame, events: DataFrame, at: str, event_date: str,
                 in_window, aggs: list) -> DataFrame:
    """Aggregates of events in a date window relative to each spine row's date.

    `in_window(event_date_col, at_col)` is the window condition; `aggs` are aggregate columns
    over the matched events. Spine rows with no events get the aggregates of an empty set
    (NULL, or 0 for counts that the caller coalesces).
    """
    pairs = _pairs(spine, at)
    e = events.withColumnRenamed(KEY, "_k")
    matched = pairs.join(e, (pairs[KEY] == e["_k"]) & in_window(e[event_date], pairs[at]), "inner")
    stats = matched.groupBy(KEY, at).agg(*aggs)
    return spine.join(stats, [KEY, at], "left")


def running_sums(spine: DataFrame, events: DataFrame, at: str, event_date: str, values: dict,
                 first_day: int | None = None, last_day: int = 0) -> DataFrame:
    """Sums of whole-number `values` (name to Column) over a date window before each spine row's date.

    The window runs from `first_day` (NULL: the beginning) to `last_day` days after `at`, both
    included; past days are negative. Events are summed per customer and date, then one sorted pass
    per customer adds them up, and a window is the difference of two running sums. A long history
    costs no more than a short one, and whole numbers stay exact. Returns one row per distinct
    (customer, date), with 0 for windows without events.
    """
    names = list(values)
    daily = events.select(F.col(KEY), F.col(event_date).alias("_day"), *[v.cast("long").alias(c) for c, v in values.items()])
    daily = daily.groupBy(KEY, "_day").agg(*[F.sum(c).alias(c) for c in names])
    ends = [F.struct(F.lit(1).alias("_sign"), F.date_add(at, last_day).alias("_day"))]
    if first_day is not None:
        ends.append(F.struct(F.lit(-1).alias("_sign"), F.date_add(at, first_day - 1).alias("_day")))
    asked = _pairs(spine, at).select(KEY, at, F.inline(F.array(*ends)))
    so_far = Window.partitionBy(KEY).orderBy("_day")  # a range: all rows of a day share its sum
    totals = asked.unionByName(daily, allowMissingColumns=True).select(
        KEY, at, "_sign", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in names])
    return totals.where("_sign IS NOT NULL").groupBy(KEY, at).agg(*[F.sum(F.col(c) * F.col("_sign")).alias(c) for c in names])


def strictly_before(event: Column, at: Column) -> Column:
    return event < at


def days_back_inclusive(days: int):
    def cond(event: Column, at: Column) -> Column:
        return (event >= F.date_sub(at, days)) & (event <= at)
    return cond
