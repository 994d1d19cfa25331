"""What vector search and vector deduplication share."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose `embedding` has a direction: not NULL, not zero, every component finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def matrix(embeddings: pd.Series) -> np.ndarray:
    """Rows of a list column as one double matrix."""
    return np.stack(embeddings.to_list()).astype(np.float64)
