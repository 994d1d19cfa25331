"""Loan-ledger operators: current ledger, days past due, labels, spine and portfolio summaries.

The ledger is a long table of (loan, instalment, delivery). Deliveries can repeat (re-sent rows)
and be corrected later (a second row for the same loan and instalment with a later
`ingested_at`). Every ledger job starts from the *current ledger*: the latest delivery per loan
and instalment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.dates import parse_date_multi, to_date_lit
from loanlens.functions.rules import valid_customer_id
from loanlens.operators.reuse import shared

LEDGER_KEY = ["loan_id", "installment_num"]
# Default label definition: 30 days past due at month-on-book 6.
DEFAULT_DPD = 30
DEFAULT_MOB = 6


def current_ledger(ledger: DataFrame, installments=None) -> DataFrame:
    """Latest delivery per (loan_id, installment_num); exact repeats collapse.

    `installments` optionally restricts the instalments first. Because the filter is on the
    dedup key it gives the same rows as filtering afterwards, but it reaches the Parquet scan.

    The dedup hash-partitions by `loan_id` only, so jobs that aggregate per loan afterwards
    reuse this partitioning instead of shuffling again; a loan never holds more than a few
    dozen rows, so the key cannot be skewed.
    """
    if installments is not None:
        ledger = ledger.filter(F.col("installment_num").isin(list(installments)))
    w = Window.partitionBy(*LEDGER_KEY).orderBy(F.col("ingested_at").desc())
    return (ledger.repartition("loan_id")
            .withColumn("_delivery_rank", F.row_number().over(w))
            .filter(F.col("_delivery_rank") == 1)
            .drop("_delivery_rank"))


def parse_ledger_dates(ledger: DataFrame) -> DataFrame:
    """Replace the text dates of the ledger by parsed dates (ISO, then d/M/yy; junk is NULL)."""
    return ledger.withColumns({
        "snapshot_date": parse_date_multi("snapshot_date"),
        "loan_start_date": parse_date_multi("loan_start_date"),
    })


def missed_installments(overdue="overdue_amt", due="due_amt") -> Column:
    """ceil(overdue / due) when due > 0 and overdue is known, else 0."""
    o, d = F.col(overdue), F.col(due)
    return F.when((d > 0) & o.isNotNull(), F.ceil(o / d).try_cast("int")).otherwise(F.lit(0))


def with_days_past_due(df: DataFrame, snapshot="snapshot_date") -> DataFrame:
    """Add `mob`, `installments_missed`, `first_missed_date` and `dpd`.

    The first missed instalment is `missed` calendar months before the snapshot, so one missed
    instalment seen on 1 March is 28 or 29 days past due. A NULL snapshot gives NULL dates.
    """
    missed = missed_installments()
    first = F.when(missed != 0, F.add_months(F.col(snapshot), -missed))
    return (df.withColumn("mob", F.col("installment_num"))
            .withColumn("installments_missed", missed)
            .withColumn("first_missed_date", first)
            .withColumn("dpd", F.when(F.col("installments_missed") == 0,
                                      F.when(F.col(snapshot).isNotNull(), F.lit(0)))
                        .otherwise(F.datediff(F.col(snapshot), F.col("first_missed_date")))))


def label_tag(dpd: int = DEFAULT_DPD, mob: int = DEFAULT_MOB) -> str:
    return f"{dpd}dpd_{mob}mob"


def matured_labels(ledger: DataFrame, snapshot=None, dpd: int = DEFAULT_DPD,
                   mob: int = DEFAULT_MOB) -> DataFrame:
    """Default labels of loans at month-on-book `mob`: 1 when at least `dpd` days past due.

    Reads the raw ledger; keeps current-ledger rows with a valid customer id and a parseable
    snapshot date, optionally only those of one snapshot date. One row per loan.
    """
    cur = current_ledger(ledger, installments=[mob])
    return labels_from_current(cur, snapshot=snapshot, dpd=dpd, mob=mob)


def labels_from_current(cur: DataFrame, snapshot=None, dpd: int = DEFAULT_DPD,
                        mob: int = DEFAULT_MOB, extra=()) -> DataFrame:
    """`matured_labels` over an already deduplicated ledger (lets jobs share one dedup).

    `extra` names further ledger columns to keep (for instance the loan start date).
    """
    cur = cur.filter((F.col("installment_num") == mob) & valid_customer_id("Customer_ID"))
    cur = cur.withColumn("snapshot_date", parse_date_multi("snapshot_date"))
    if snapshot is None:
        cur = cur.filter(F.col("snapshot_date").isNotNull())
    else:
        cur = cur.filter(F.col("snapshot_date") == to_date_lit(snapshot))
    cur = with_days_past_due(cur)
    return cur.select(
        "loan_id", "Customer_ID",
        (F.col("dpd") >= dpd).cast("int").alias("label"),
        F.lit(label_tag(dpd, mob)).alias("label_def"),
        "snapshot_date", *extra,
    )


def application_spine(ledger: DataFrame) -> DataFrame:
    """One application row per loan: the current instalment-0 row, start date parsed."""
    cur = current_ledger(ledger, installments=[0])
    return cur.select("loan_id", "Customer_ID",
                      parse_date_multi("loan_start_date").alias("loan_start_date"),
                      "loan_amt", "tenure")


def application_changes(ledger: DataFrame) -> DataFrame:
    """What each ledger delivery (all rows that landed in one UTC month) changed per application month.

    Returns `delivery_month`, `application_month`, loans `added` to the month, `removed` from it and
    `changed` in it (another customer, start date, amount or tenure), and its `applications` after the
    delivery. Each loan's states are compared in landing order, so all deliveries take one pass.
    """
    landed = F.trunc(F.to_utc_timestamp("ingested_at", F.current_timezone()), "month")
    state = F.struct("Customer_ID", parse_date_multi("loan_start_date").alias("start"), "loan_amt", "tenure")
    states = ledger.where("installment_num = 0").groupBy("loan_id", landed.alias("delivery_month")).agg(
        F.max_by(state, "ingested_at").alias("now"))
    states = states.withColumn("before", F.lag("now").over(Window.partitionBy("loan_id").orderBy("delivery_month")))
    month, previous = F.trunc("now.start", "month"), F.trunc("before.start", "month")
    moved = ~month.eqNullSafe(previous)
    changes = F.array(F.struct(previous.alias("application_month"), F.when(moved, "removed").alias("change")),
                      F.struct(month.alias("application_month"), F.when(moved, "added").when(
                          ~F.col("now").eqNullSafe(F.col("before")), "changed").alias("change")))
    rows = states.select("delivery_month", F.inline(changes)).where("application_month IS NOT NULL AND change IS NOT NULL")
    counts = rows.groupBy("delivery_month", "application_month").agg(
        *[F.count_if(F.col("change") == kind).alias(kind) for kind in ("added", "removed", "changed")])
    so_far = Window.partitionBy("application_month").orderBy("delivery_month")  # one row per delivery
    return counts.withColumn("applications", F.sum(F.col("added") - F.col("removed")).over(so_far))


def overdue_window_labels(ledger: DataFrame, first_mob: int = 3, last_mob: int = 6) -> DataFrame:
    """Legacy label: 1 when any instalment `first_mob`..`last_mob` has a positive overdue amount.

    One row per loan with an instalment-0 row and a parseable start date. Prediction and
    observation dates are `first_mob` and `last_mob` months after the start. Loans too young to be
    observed get 0. One aggregation per loan replaces a distinct + self-join, and it runs on the
    loan partitioning left by the dedup, so it adds no shuffle.
    """
    cur = current_ledger(ledger, installments=[0] + list(range(first_mob, last_mob + 1)))
    per_loan = cur.groupBy("loan_id").agg(
        F.max(F.when(F.col("installment_num") == 0,
                     F.struct(F.col("Customer_ID"), F.col("loan_start_date")))).alias("app"),
        F.max(F.when(F.col("installment_num").between(first_mob, last_mob)
                     & (F.col("overdue_amt") > 0), 1).otherwise(0)).alias("label"),
    )
    start = parse_date_multi(F.col("app.loan_start_date"))
    return (per_loan.filter(F.col("app").isNotNull())
            .withColumn("_start", start)
            .filter(F.col("_start").isNotNull())
            .select(F.col("app.Customer_ID").alias("Customer_ID"), "loan_id",
                    F.add_months("_start", first_mob).alias("prediction_date"),
                    F.add_months("_start", last_mob).alias("observation_date"),
                    F.col("label").cast("int").alias("label")))


def early_repayment_summary(ledger: DataFrame, last_installment: int = 2) -> DataFrame:
    """Per customer, paid, due and overdue totals over instalments 0..`last_installment`.

    The ratio paid / due is 1.0 when nothing was due. Partial aggregation runs before the
    shuffle, so a customer holding a large share of the ledger sends one row per task.
    """
    cur = current_ledger(ledger, installments=list(range(0, last_installment + 1)))
    agg = cur.groupBy("Customer_ID").agg(
        F.coalesce(F.sum("paid_amt"), F.lit(0.0)).alias("hist_total_paid"),
        F.coalesce(F.sum("due_amt"), F.lit(0.0)).alias("hist_total_due"),
        F.coalesce(F.sum("overdue_amt"), F.lit(0.0)).alias("hist_total_overdue"),
    )
    return agg.withColumn(
        "hist_payment_ratio",
        F.when(F.col("hist_total_due") > 0, F.col("hist_total_paid") / F.col("hist_total_due"))
        .otherwise(F.lit(1.0)))


def delinquency_by_snapshot(ledger: DataFrame) -> DataFrame:
    """Per snapshot month: loans observed, loans 30+ and 90+ days past due, overdue total.

    A first aggregation per (snapshot, loan) runs on the loan partitioning left by the dedup,
    so only one small partial aggregate per snapshot month is shuffled.
    """
    cur = with_days_past_due(parse_ledger_dates(current_ledger(ledger)))
    cur = cur.filter(F.col("snapshot_date").isNotNull())
    per_loan = cur.groupBy("snapshot_date", "loan_id").agg(
        F.max("dpd").alias("dpd"), F.sum("overdue_amt").alias("overdue_amt"))
    out = per_loan.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(F.col("dpd") >= 30).alias("dpd30_loans"),
        F.count_if(F.col("dpd") >= 90).alias("dpd90_loans"),
        F.coalesce(F.sum("overdue_amt"), F.lit(0.0)).alias("overdue_total"),
    )
    return out.withColumn("dpd30_share", F.col("dpd30_loans") / F.col("loans"))


def default_rate_by_origination(ledger: DataFrame, dpd: int = DEFAULT_DPD,
                                mob: int = DEFAULT_MOB) -> DataFrame:
    """Default rate at month-on-book `mob` by origination month of the loan."""
    cur = current_ledger(ledger, installments=[mob]).filter(valid_customer_id("Customer_ID"))
    cur = parse_ledger_dates(cur).filter(
        F.col("snapshot_date").isNotNull() & F.col("loan_start_date").isNotNull())
    cur = with_days_past_due(cur)
    out = cur.groupBy(F.trunc("loan_start_date", "month").alias("origination_month")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(F.col("dpd") >= dpd).alias("defaults"),
    )
    return out.withColumn("default_rate", F.col("defaults") / F.col("loans"))


def overdue_truth(ledger: DataFrame, first_mob: int = 3, last_mob: int = 6) -> DataFrame:
    """Per loan: 1 when any instalment `first_mob`..`last_mob` is overdue.

    Young loans without those instalments get 0. Runs on the loan partitioning of the dedup.
    """
    return current_ledger(ledger).groupBy("loan_id").agg(F.max(
        F.when(F.col("installment_num").between(first_mob, last_mob) & (F.col("overdue_amt") > 0), 1)
        .otherwise(0)).cast("int").alias("label"))


# Days-past-due buckets used for roll rates, as (name, lowest dpd) in ascending order.
DPD_BUCKETS = [("current", 0), ("1-29", 1), ("30-59", 30), ("60-89", 60), ("90+", 90)]


def dpd_bucket(dpd_col: str = "dpd"):
    expr = None
    for name, lo in reversed(DPD_BUCKETS):
        cond = F.col(dpd_col) >= lo
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def observed_ledger(ledger: DataFrame) -> DataFrame:
    """Current-ledger rows with a valid id and parseable dates, with days past due."""
    cur = current_ledger(ledger).filter(valid_customer_id("Customer_ID"))
    cur = parse_ledger_dates(cur).filter(
        F.col("snapshot_date").isNotNull() & F.col("loan_start_date").isNotNull())
    return with_days_past_due(cur)


def vintage_curves(ledger: DataFrame) -> DataFrame:
    """Per origination month and month on book: loans observed and the cumulative share of the
    cohort that has been 30+ and 90+ days past due by then.

    A loan's first bad month is found per loan (on the dedup's loan partitioning); the curve is
    a running sum over the small (cohort, month-on-book) table.
    """
    rows = shared(observed_ledger(ledger).select(
        "loan_id", "mob", "dpd", F.trunc("loan_start_date", "month").alias("cohort")))
    per_loan = rows.groupBy("loan_id").agg(
        F.min("cohort").alias("cohort"),
        F.min(F.when(F.col("dpd") >= 30, F.col("mob"))).alias("first30"),
        F.min(F.when(F.col("dpd") >= 90, F.col("mob"))).alias("first90"))
    sizes = per_loan.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_loans"))
    observed = rows.groupBy("cohort", "mob").agg(F.count_distinct("loan_id").alias("loans_observed"))
    new30 = per_loan.groupBy("cohort", F.col("first30").alias("mob")).agg(F.count(F.lit(1)).alias("n30"))
    new90 = per_loan.groupBy("cohort", F.col("first90").alias("mob")).agg(F.count(F.lit(1)).alias("n90"))
    w = Window.partitionBy("cohort").orderBy("mob").rowsBetween(Window.unboundedPreceding, 0)
    grid = (observed.join(new30, ["cohort", "mob"], "left").join(new90, ["cohort", "mob"], "left")
            .join(sizes, "cohort"))
    return grid.select(
        F.col("cohort").alias("origination_month"), "mob", "cohort_loans", "loans_observed",
        F.sum(F.coalesce("n30", F.lit(0))).over(w).alias("ever_30dpd"),
        F.sum(F.coalesce("n90", F.lit(0))).over(w).alias("ever_90dpd"),
    ).withColumns({"ever_30dpd_rate": F.col("ever_30dpd") / F.col("cohort_loans"),
                   "ever_90dpd_rate": F.col("ever_90dpd") / F.col("cohort_loans")})


def roll_rates(ledger: DataFrame) -> DataFrame:
    """Share of loans moving between days-past-due buckets from one instalment to the next.

    The previous instalment comes from a `lag` over each loan's instalments, which reuses the
    dedup's loan partitioning instead of a self-join shuffle. Keyed by the later snapshot month.
    """
    rows = observed_ledger(ledger).withColumn("bucket", dpd_bucket())
    w = Window.partitionBy("loan_id").orderBy("installment_num")
    pairs = rows.select("loan_id", "installment_num", "snapshot_date", "bucket",
                        F.lag("installment_num").over(w).alias("prev_num"),
                        F.lag("bucket").over(w).alias("from_bucket"))
    pairs = pairs.filter(F.col("prev_num") == F.col("installment_num") - 1)
    counts = pairs.groupBy("snapshot_date", "from_bucket", F.col("bucket").alias("to_bucket")).agg(
        F.count(F.lit(1)).alias("loans"))
    w2 = Window.partitionBy("snapshot_date", "from_bucket")
    return counts.withColumn("share", F.col("loans") / F.sum("loans").over(w2))
