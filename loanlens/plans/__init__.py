"""Ready-made jobs over the portfolio tables; each is a function of (spark, root) -> DataFrame."""
