"""loanlens: credit-risk data work on Spark.

The library turns raw loan-ledger, customer and score extracts into validated silver tables,
point-in-time features, default labels, trained Spark ML models, monitoring metrics and
retraining decisions. Every step is a DataFrame-to-DataFrame operator, so Catalyst plans each
job end to end and the work scales with the cluster.

Sub-packages:
    functions  -- scalar Column builders (date parsing, numeric cleaning, validation rules)
    sources    -- reading, landing and writing tables (CSV, Parquet, JSON, snapshots)
    operators  -- table operators (ledger, features, temporal joins, metrics, modeling, governance)
    plans      -- ready-made jobs over the portfolio tables, each a function of (spark, root)
    streaming  -- Structured Streaming versions of the ledger jobs
"""

__version__ = "0.1.0"
