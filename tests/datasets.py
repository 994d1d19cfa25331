"""Where the test tables lie, and DuckDB connections over them."""

import os

import duckdb

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ["loan_daily", "customer_attributes", "customer_financials", "customer_clickstream",
          "loan_scores", "model_registry", "model_split_metrics"]


def data_root(name: str) -> str:
    """Folder of one test data set: a scale such as `sf0.01`, or `odd` beside the scales."""
    direct = os.path.join(DATA_DIR, name)
    if os.path.isdir(direct):
        return direct
    return os.path.join(os.path.dirname(DATA_DIR.rstrip("/")), name)


_duck = {}


def duck_for(root: str):
    """A DuckDB connection with the tables under `root` registered as views."""
    if root not in _duck:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            path = os.path.join(root, f"{t}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        _duck[root] = con
    return _duck[root]
