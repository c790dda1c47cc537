"""A quality score for documents from the probabilities of their lines.

A conditional random field gives each line the probability that it is good, in
view of all lines of the document (forward-backward). The score of a document is
the mean of its lines' probabilities, weighted by their length.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewatch.llm.line_crf import LineCrf
from farewatch.llm.line_features import line_features


def document_score(text: str | None, model: LineCrf) -> float:
    """Between 0 and 1, higher for better texts. Each line weighs its characters and one more, so an empty text has a score too."""
    features, lengths = line_features(text)
    weights = lengths + 1.0
    return float(min(max((model.marginals(features) * weights).sum() / weights.sum(), 0.0), 1.0))


def score_quality(docs: DataFrame, model: LineCrf, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1 from ``threshold`` on, else 0).

    Null counts as empty. All rows and columns stay; columns of the two names are
    replaced. Rows are independent: nothing is shuffled.
    """

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series([document_score(t, model) for t in text], dtype="float64")

    kept = docs.drop("score", "predicted").withColumn("score", score("text"))
    return kept.withColumn("predicted", F.when(F.col("score") >= threshold, 1).otherwise(0))
