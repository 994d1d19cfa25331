"""Row-multiset comparison of a Spark result with a DuckDB result."""

import datetime as dt
import decimal
import math
from collections import Counter

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, (np.floating, float)):
        v = float(v)
        if v == 0:
            return 0.0
        return float(f"{v:.6g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(records, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in records)


def assert_same_rows(spark_df, duck_rel, columns=None):
    """Spark DataFrame and DuckDB relation hold the same rows (floats to 6 significant digits)."""
    got = [r.asDict(recursive=True) for r in spark_df.collect()]
    names = list(spark_df.columns) if columns is None else columns
    dcols = [d[0] for d in duck_rel.description]
    want = [dict(zip(dcols, r)) for r in duck_rel.fetchall()]
    missing = [c for c in names if c not in dcols]
    assert not missing, f"oracle lacks columns {missing}"
    g, w = rows_of(got, names), rows_of(want, names)
    if g != w:
        extra = list((g - w).items())[:5]
        lack = list((w - g).items())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; "
                             f"unexpected {extra}; missing {lack}")
