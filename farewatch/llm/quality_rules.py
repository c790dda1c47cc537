"""Rules that decide which texts stay: counts of words and repetitions, and the share of content among the lines.

A conditional random field labels the sequence of lines as content or boilerplate;
the most likely labelling (Viterbi) gives the share of a text's characters that is
content.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewatch.llm.columns import unused
from farewatch.llm.line_crf import LineCrf
from farewatch.llm.line_features import line_features

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\x0b\f\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """How many words stand in a window of ``window`` words that occurs twice or more."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    n = len(ids) - window + 1
    key = ids[:n]
    for k in range(1, window):
        if k > 1:  # keeps the combined numbers small
            key = np.unique(key, return_inverse=True)[1]
        key = key * len(numbers) + ids[k : n + k]
    _, where, times = np.unique(key, return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[where] > 1)
    covered = np.zeros(len(ids), bool)
    for k in range(window):
        covered[again + k] = True
    return int(covered.sum())


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """The numbers named in ``COUNTS``; words are separated by ASCII white space, null is empty.

    ``n_dup_lines`` counts lines with a word that equal an earlier line.
    """
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def content_share(text: str | None, model: LineCrf) -> float:
    """The share of characters in lines labelled as content; 0 without any character."""
    features, lengths = line_features(text)
    return float((model.best_labels(features) * lengths).sum() / max(lengths.sum(), 1))


def apply_rules(
    docs: DataFrame, model: LineCrf, min_words: int = 50, max_repeated: int = 50, min_content: float = 0.5
) -> DataFrame:
    """``docs`` with the counts of ``COUNTS``, ``content_share``, ``base_failed`` and ``kept``.

    ``base_failed`` means fewer than ``min_words`` words, or more than
    ``max_repeated`` percent of them in repeated three-word windows. Other texts are
    kept if at least ``min_content`` of their characters is content. Null and empty
    texts have no words and fail. All rows and columns stay; columns of the new
    names are replaced. Rows are independent: nothing is shuffled.
    """
    kinds = ", ".join(f"{name} long" for name in COUNTS)

    @F.pandas_udf(f"{kinds}, content_share double")
    def measure(text: pd.Series) -> pd.DataFrame:
        rows = [(*text_counts(t), content_share(t, model)) for t in text]
        return pd.DataFrame(rows, columns=[*COUNTS, "content_share"])

    kept = docs.drop(*COUNTS, "content_share", "base_failed", "kept")
    (measured,) = unused(kept, "measured")
    few = F.col("n_words") < min_words
    return (
        kept.withColumn(measured, measure("text"))
        .select(*kept.columns, f"{measured}.*")
        .withColumn("base_failed", few | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("content_share") >= min_content))
    )
