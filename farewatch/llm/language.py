"""Language identification of texts that may mix several languages.

A model holds the likelihood of hashed letter trigrams in each language. The words
of a text are taken to be drawn from a mixture of languages; expectation
maximisation estimates their proportions. Languages join the mixture in order of
their proportion for as long as the penalised likelihood (BIC) of the text grows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewatch.llm.columns import unused

BUCKET_BITS = 16
UNKNOWN = "und"
STEPS = 12
# Long texts are read in blocks of so many code points, whose word likelihoods are summed up alike.
BLOCK = 1 << 20
NO_LETTER = re.compile(r"[\W\d_]")
# Which code points are letters; the lower-case form of each below 2**16, and one class for those above.
LETTER = np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool)
LOWER = np.array([ord(low) if len(low := chr(c).lower()) == 1 else c for c in range(1 << 16)] + [1 << 16], np.uint32)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def blocks(text: str) -> Iterator[str]:
    """Parts of a long text, each cut at the first sign after ``BLOCK`` characters that is no letter."""
    at = 0
    while at < len(text):
        sign = NO_LETTER.search(text, at + BLOCK)
        end = sign.start() if sign else len(text)
        yield text[at:end]
        at = end


def trigram_buckets(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashed trigrams of lower-cased words with one blank at each side, and where each word's trigrams start."""
    points = _code_points(text)
    letters = LETTER[points]
    if not letters.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    padded = np.zeros(len(points) + 2, np.uint32)
    padded[1:-1] = np.where(letters, LOWER[np.minimum(points, 1 << 16)], 0)
    hashed = (padded[:-2] * np.uint32(0x9E3779B1)) ^ (padded[1:-1] * np.uint32(0x85EBCA77)) ^ (padded[2:] * np.uint32(0xC2B2AE3D))
    hashed = (hashed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BUCKET_BITS)
    first = letters & (padded[:-2] == 0)
    return hashed[letters].astype(np.int64), np.flatnonzero(first[letters])


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_likelihood: np.ndarray  # trigram bucket x language, float32

    def word_scores(self, text: str) -> np.ndarray:
        """Log-likelihood of each word in each language."""
        parts = []
        for block in blocks(text):
            buckets, starts = trigram_buckets(block)
            if len(buckets):
                parts.append(np.add.reduceat(self.log_likelihood[buckets], starts, axis=0))
        return np.concatenate(parts) if parts else np.empty((0, len(self.languages)), np.float32)

    def mixture(self, text: str) -> dict[str, float]:
        """The languages of a text with their shares of its words, largest first; empty if it has no letter."""
        scores = self.word_scores(text)
        if not len(scores):
            return {}
        best = scores.max(axis=1, keepdims=True)
        odds, base = np.exp(scores - best), float(best.sum())
        chosen, shares, value = [], np.ones(1), -np.inf
        order = np.argsort(-_proportions(odds)[0], kind="stable")
        for k in range(1, len(order) + 1):
            trial, log_sum = _proportions(odds[:, order[:k]])
            penalised = base + log_sum - 0.5 * k * np.log(len(scores))
            if penalised <= value:
                break
            chosen, shares, value = order[:k], trial, penalised
        ranked = sorted(zip(-shares, (self.languages[i] for i in chosen)))
        return {language: float(-share) for share, language in ranked}


def _proportions(odds: np.ndarray) -> tuple[np.ndarray, float]:
    """Mixture weights by expectation maximisation, and the log-likelihood they give."""
    n, k = odds.shape
    weights = np.full(k, 1 / k, odds.dtype)
    if k > 1:
        for _ in range(STEPS):
            weights = weights * ((1 / np.maximum(odds @ weights, 1e-30)) @ odds) / n
    return weights, float(np.log(np.maximum(odds @ weights, 1e-30)).sum())


def train(labelled: DataFrame, max_docs: int = 20_000, smoothing: float = 0.5) -> LanguageModel:
    """Learn trigram likelihoods from ``labelled`` (``doc_id``, ``text``, ``lang``).

    Rows without text or language are left out. Of each language, all documents are
    used if it has up to ``max_docs``, else about so many, chosen by a hash; so a
    rare language is learned however large the table is. Spark counts the trigrams;
    only sums per language and bucket reach the driver.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    held = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    common = {lang: int(max_docs / n * (1 << 30)) for lang, n in held.items() if n > max_docs}
    sample = rows
    if common:
        limit = F.create_map(*(F.lit(x) for pair in common.items() for x in pair))[F.col("lang")]
        # The text takes part, so that rows without an id are not drawn all together.
        sample = rows.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < F.coalesce(limit, F.lit(1 << 30)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(c for c in batch.columns)):
                total = sums.setdefault(lang.as_py(), np.zeros(1 << BUCKET_BITS, np.int64))
                for block in blocks(text.as_py()):
                    total += np.bincount(trigram_buckets(block)[0], minlength=1 << BUCKET_BITS)
        for lang, total in sums.items():
            used = np.flatnonzero(total)
            columns = [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "bucket", "n"])

    counted = sample.select("lang", "text").mapInArrow(count, "lang string, bucket long, n long")
    sums = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(sums["lang"].unique()))
    table = np.full((1 << BUCKET_BITS, len(languages)), smoothing)
    for i, language in enumerate(languages):
        own = sums[sums["lang"] == language]
        table[own["bucket"].to_numpy(), i] += own["n"].to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` (its main language), ``score`` (that language's share) and ``lang_shares`` (a map).

    Texts without a letter, null and empty ones included, get ``und`` with score 0,
    and so do all texts if the model knows no language. All rows and columns stay;
    columns of these three names are replaced.
    """

    @F.pandas_udf("struct<lang_pred string, score double, lang_shares map<string,double>>")
    def predict(text):
        import pandas as pd

        found = [model.mixture(t) if t and model.languages else {} for t in text]
        best = [next(iter(m.items()), (UNKNOWN, 0.0)) for m in found]
        names, shares = [b[0] for b in best], [min(b[1], 1.0) for b in best]
        return pd.DataFrame({"lang_pred": names, "score": shares, "lang_shares": found})

    kept = docs.drop("lang_pred", "score", "lang_shares")
    (found,) = unused(kept, "found")
    return kept.withColumn(found, predict("text")).select(*kept.columns, f"{found}.*")
