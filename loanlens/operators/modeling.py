"""Model preparation: category codes, fitted medians and scaling, splits and class weights."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "Unknown"


def category_level(col: str):
    """Level of a categorical value: trimmed, upper-cased, NULL as `Unknown`."""
    return F.coalesce(F.upper(F.trim(F.col(col))), F.lit(UNKNOWN))


def fit_category_codes(df: DataFrame, col: str) -> DataFrame:
    """Levels in byte order with 0-based codes and row counts; `Unknown` is always a level.

    The window runs over the distinct levels only (a category list, not data rows).
    """
    counts = df.groupBy(category_level(col).alias("level")).agg(F.count(F.lit(1)).alias("rows"))
    counts = counts.unionByName(
        df.sparkSession.createDataFrame([(UNKNOWN, 0)], "level string, rows long"))
    levels = counts.groupBy("level").agg(F.sum("rows").alias("rows"))
    return levels.select("level", (F.row_number().over(Window.orderBy("level")) - 1)
                         .cast("int").alias("code"), "rows")


def category_code_map(codes: DataFrame) -> dict:
    """The fitted level-to-code map; a category list, small enough to keep with the model."""
    return {r.level: r.code for r in codes.select("level", "code").collect()}


def apply_category_codes(df: DataFrame, col: str, code_map: dict, out: str) -> DataFrame:
    """Replace a categorical column by its code; unseen levels take the code of `Unknown`."""
    mapping = F.create_map(*[x for k, v in sorted(code_map.items()) for x in (F.lit(k), F.lit(v))])
    return df.withColumn(out, F.coalesce(mapping[category_level(col)], F.lit(code_map[UNKNOWN])))


# ---------------------------------------------------------------------------------------------
# Temporal and stratified splits
# ---------------------------------------------------------------------------------------------

# Window lengths in months counted back from the reference month: out-of-time, test,
# validation and train.
DEFAULT_WINDOW_MONTHS = {"oot": 1, "test": 2, "validation": 3, "train": 12}
SPLIT_ORDER = ["train", "validation", "test", "oot"]


def relative_windows(snapshot, label_lag_months: int = 6, lengths=None) -> dict:
    """Split windows (first month, last month), counted back from snapshot minus the label lag.

    The out-of-time window is the reference month itself; the others precede it in the order
    test, validation, train. All bounds are inclusive month starts.
    """
    from loanlens.functions.dates import add_months_py, as_date
    lengths = dict(DEFAULT_WINDOW_MONTHS if lengths is None else lengths)
    ref = add_months_py(as_date(snapshot).replace(day=1), -label_lag_months)
    windows, end = {}, ref
    for split in ("oot", "test", "validation", "train"):
        start = add_months_py(end, -(lengths[split] - 1))
        windows[split] = (start, end)
        end = add_months_py(start, -1)
    return windows


def assign_window(date_col: str, windows: dict):
    """Name of the first window containing the date's month, else NULL (a CASE expression)."""
    from loanlens.functions.dates import to_date_lit
    month = F.trunc(F.col(date_col), "month")
    expr = None
    for split, (lo, hi) in windows.items():
        cond = month.between(to_date_lit(lo), to_date_lit(hi))
        expr = F.when(cond, F.lit(split)) if expr is None else expr.when(cond, F.lit(split))
    return expr


def windows_frame(spark, windows: dict) -> DataFrame:
    return spark.createDataFrame([(k, lo, hi) for k, (lo, hi) in windows.items()],
                                 "split string, window_start date, window_end date")


def stratified_split(df: DataFrame, key: str, label: str, test_share: float = 0.2,
                     seed: int = 42, buckets: int | None = None) -> DataFrame:
    """Seeded split keeping class shares: exactly round(test_share * n_c) test rows per class.

    Rows are ordered within their class by a 64-bit hash of (key, seed), so a row's split
    depends only on its key and the seed, never on partitioning. The cut point per class is
    found with distributed running counts, so no class is ever sorted in one task.
    """
    from loanlens.operators import ranking as R
    h = df.select(key, label, F.xxhash64(F.col(key).cast("string"), F.lit(seed)).alias("_h"))
    counts = h.groupBy(label, "_h").agg(F.count(F.lit(1)).alias("_n"))
    ladder = R.running_totals(counts, [label], "_h", ["_n"], buckets)
    sizes = counts.groupBy(label).agg(F.sum("_n").alias("_total"))
    quota = F.floor(F.col("_total") * test_share + 0.5)
    cut = (ladder.join(sizes, label).filter(F.col("cum__n") <= quota)
           .groupBy(label).agg(F.max("_h").alias("_cut")))
    out = h.join(cut, label, "left")
    is_test = F.coalesce(F.col("_h") <= F.col("_cut"), F.lit(False))
    return out.select(key, label, F.when(is_test, "test").otherwise("train").alias("split"))


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Per class: rows and weight n / (k * n_c), so every class weighs n / k in total."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    every = Window.partitionBy()
    n, k = F.sum("rows").over(every), F.count(F.lit(1)).over(every)
    return counts.select(label, "rows", (n / (k * F.col("rows"))).alias("weight"))


# ---------------------------------------------------------------------------------------------
# Fitted preprocessing: exact medians and standardisation, learnt on the training rows only
# ---------------------------------------------------------------------------------------------

MEDIAN_RANGES = 500
# Columns whose values are computed in one go.
BLOCK_COLUMNS = 20


def _cells(df: DataFrame, columns: list) -> DataFrame:
    """One row per row and column: the `column`'s position and its `value` as a double.

    Aggregating these by column takes the same few instructions for any number of columns. An expression
    for each of many columns becomes a method too large for the JVM to compile, so blocks of columns are
    read apart.
    """
    blocks = [range(i, min(i + BLOCK_COLUMNS, len(columns))) for i in range(0, len(columns), BLOCK_COLUMNS)]
    return reduce(DataFrame.union, [
        df.select(F.posexplode(F.array(*[F.col(columns[i]).cast("double") for i in block])).alias("column", "value"))
        .select((F.col("column") + block.start).alias("column"), "value") for block in blocks])


def exact_medians(df: DataFrame, columns: list) -> DataFrame:
    """Exact median (middle pair averaged) and NULL count per column.

    Every pass over `df` counts the values of all columns in equal ranges between two bounds, and the
    next pass looks only at the range that holds the middle, between the least and the greatest value
    found there. A pass exchanges at most `MEDIAN_RANGES` counts per column and task, and a few passes
    suffice, so store `df` first where it is costly to compute. NaN counts as missing.
    """
    x = F.when(~F.isnan("value"), F.col("value"))
    found = {r.column: r for r in _cells(df, columns).groupBy("column").agg(
        F.count(F.lit(1)).alias("rows"), F.count(x).alias("n"), F.min(x).alias("low"), F.max(x).alias("high")).collect()}
    counts = [found[i].n if found else 0 for i in range(len(columns))]
    missing = [found[i].rows - found[i].n if found else 0 for i in range(len(columns))]
    medians: list[float | None] = [None] * len(columns)
    # Per open column: bounds of the middle, and its (lower) rank among the values between them.
    bounds = {i: (found[i].low, found[i].high, (counts[i] + 1) // 2) for i in range(len(columns)) if counts[i]}
    while bounds:
        for i, (low, high, _) in list(bounds.items()):
            if low == high:
                medians[i] = low
                del bounds[i]
        if not bounds:
            break
        still_open = list(bounds)
        low, high = (F.array(*[F.lit(bounds[i][end]) for i in still_open])[F.col("column")] for end in (0, 1))
        place = F.least(F.floor((x / 2 - low / 2) / (high / 2 - low / 2) * MEDIAN_RANGES), F.lit(MEDIAN_RANGES - 1))
        found = (_cells(df, [columns[i] for i in still_open]).where(x.between(low, high)).groupBy("column", place.alias("place"))
                 .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
                 .orderBy("column", "place").collect())
        for position, i in enumerate(still_open):
            rank = bounds[i][2]
            ranges = iter([r for r in found if r.column == position])
            below, middle = 0, next(ranges)
            while below + middle.n < rank:
                below, middle = below + middle.n, next(ranges)
            if counts[i] % 2 == 0 and below + middle.n == rank:
                # The middle pair is the greatest value of this range and the least of the next.
                medians[i] = (middle.high + next(ranges).low) / 2
                del bounds[i]
            else:
                bounds[i] = (middle.low, middle.high, rank - below)
    return df.sparkSession.createDataFrame(
        list(zip(columns, medians, missing)), "column_name string, median double, missing long")


def standard_stats(df: DataFrame, columns: list) -> DataFrame:
    """Mean, population deviation and non-NULL count per column, in one pass."""
    stats = _cells(df, columns).groupBy("column").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"), F.count("value").alias("n"))
    names = df.sparkSession.createDataFrame(list(enumerate(columns)), "column int, column_name string")
    return names.join(stats, "column", "left").select("column_name", "mean", "std", F.coalesce("n", F.lit(0)).alias("n"))


def fitted_values(stats: DataFrame, value_col: str) -> dict:
    """Bring one fitted statistic per feature to the driver (a handful of numbers)."""
    return {r.column_name: r[value_col] for r in stats.select("column_name", value_col).collect()}


def scale_columns(df: DataFrame, means: dict, stds: dict) -> DataFrame:
    """(x - mean) / std, 0 where the deviation is 0 or unknown."""
    out = {}
    for c, m in means.items():
        s = stds.get(c)
        if m is None or not s:
            out[c] = F.lit(0.0)
        else:
            out[c] = (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
    return df.withColumns(out)


def fill_with_values(df: DataFrame, values: dict) -> DataFrame:
    """Replace NULLs of each column by its fitted value; columns without one are left as is."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(float(v)))
                           for c, v in values.items() if v is not None})
