"""Checks that each loan's arrears and balance follow from its payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.dates import parse_date_multi
from loanlens.operators import ledger as L

AMOUNTS = ["loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance"]


def reconcile_ledger(ledger: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Rows of the current ledger that don't follow from the same loan's row one instalment earlier.

    Findings: `overdue_amt` (earlier arrears plus amount due less amount paid) and `balance` (earlier balance
    less amount paid) where the stored amount is off by more than `tolerance`, and `gap` where the earlier row
    is missing. An amount that needs a NULL or NaN value isn't judged. `label_changes` marks findings that turn
    the default label of the loan. A loan is only ever compared with itself, on the partitioning that the
    current ledger leaves, so this takes one exchange.
    """
    rows = L.current_ledger(ledger.where("installment_num >= 0")).withColumns({c: F.nanvl(c, F.lit(None)) for c in AMOUNTS})
    number, by_loan = F.col("installment_num"), Window.partitionBy("loan_id").orderBy("installment_num")
    earlier = lambda column, start: F.when(number == 0, start).otherwise(F.lag(column).over(by_loan))
    rows = rows.withColumns({
        "gap": (number > 0) & ~F.lag("installment_num").over(by_loan).eqNullSafe(number - 1),
        "expected_overdue": earlier("overdue_amt", F.lit(0.0)) + F.col("due_amt") - F.col("paid_amt"),
        "expected_balance": earlier("balance", F.col("loan_amt")) - F.col("paid_amt")})
    # `greatest` would turn an unknown amount into 0.
    rows = rows.withColumns({c: F.when(F.col(c) < 0, 0.0).otherwise(F.col(c)) for c in ("expected_overdue", "expected_balance")})

    day = parse_date_multi("snapshot_date")

    def in_default(overdue: str) -> Column:
        late = F.datediff(day, F.add_months(day, -L.missed_installments(overdue)))
        return F.coalesce(late >= L.DEFAULT_DPD, F.lit(False))

    turns = (number == L.DEFAULT_MOB) & (in_default("overdue_amt") != in_default("expected_overdue"))
    off = lambda stored, expected: ~F.col("gap") & (F.abs(F.col(stored) - F.col(expected)) > tolerance)
    unknown = F.lit(None).cast("double")
    finding = lambda when, name, stored, expected, changes: F.struct(
        F.when(when, name).alias("finding"), stored.alias("stored"), expected.alias("expected"), changes.alias("label_changes"))
    return rows.select("loan_id", "installment_num", F.inline(F.array(
        finding(F.col("gap"), "gap", unknown, unknown, F.lit(False)),
        finding(off("overdue_amt", "expected_overdue"), "overdue_amt", F.col("overdue_amt"), F.col("expected_overdue"), turns),
        finding(off("balance", "expected_balance"), "balance", F.col("balance"), F.col("expected_balance"), F.lit(False)),
    ))).where("finding IS NOT NULL")
