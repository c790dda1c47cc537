"""Stored stations whose names nearly equal a wanted one, found without comparing all pairs of names."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Latin letters with marks, and the letters below the marks.
MARKED = [chr(c) for c in range(0xC0, 0x250) if len(unicodedata.normalize("NFD", chr(c))) > 1]
PLAIN = [unicodedata.normalize("NFD", c)[0] for c in MARKED]


def folded_name(name: Column) -> Column:
    """The name in lower case without marks, outer or repeated white space, and a final "Hbf"."""
    plain = F.regexp_replace(F.translate(name, "".join(MARKED), "".join(PLAIN)), r"\p{M}", "")
    return F.regexp_replace(F.trim(F.regexp_replace(F.lower(plain), r"\s+", " ")), " hbf$", "")


def name_grams(folded: Column) -> Column:
    """The distinct sequences of three characters, with a space at both ends of the name."""
    padded = F.concat(F.lit(" "), folded, F.lit(" "))
    starts = F.sequence(F.lit(1), F.char_length(folded))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(padded, i, F.lit(3))))


def similar_names(terms: DataFrame, stations: DataFrame, min_similarity: float = 0.6) -> DataFrame:
    """Each wanted name (``seq, search``) with the stations (``id, name``) of nearly equal name.

    ``similarity`` is the share of three-character sequences that both folded names have in
    common, of all they have. Two names that reach ``min_similarity`` must share one of their
    rarest sequences, as many as each could miss plus one; so only names that meet there are
    compared. Null and empty names match nothing.
    """
    wanted = terms.select("seq", "search", folded_name(F.col("search")).alias("wanted")).where("wanted != ''")
    stored = stations.select("id", "name", folded_name(F.col("name")).alias("stored")).where("stored != ''")
    names = wanted.select(F.col("wanted").alias("text")).union(stored.select("stored")).distinct()
    grams = names.select("text", F.explode(name_grams(F.col("text"))).alias("gram"))
    counted = grams.join(grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n")), "gram")
    rarest = counted.groupBy("text").agg(F.array_sort(F.collect_list(F.struct("n", "gram"))).alias("grams"))
    size = F.size("grams")
    # The small margin keeps rounding errors from cutting the list short.
    decisive = F.slice("grams", 1, size - F.ceil(size * min_similarity - 1e-9).cast("int") + 1)
    keys = rarest.select("text", F.explode(decisive["gram"]).alias("gram"))
    meeting = (
        keys.join(wanted.select(F.col("wanted").alias("text")), "text", "left_semi").withColumnRenamed("text", "wanted")
        .join(keys.join(stored.select(F.col("stored").alias("text")), "text", "left_semi").withColumnRenamed("text", "stored"), "gram")
        .select("wanted", "stored")
        .distinct()
    )
    a, b = name_grams(F.col("wanted")), name_grams(F.col("stored"))
    similarity = F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))
    near = meeting.withColumn("similarity", similarity).where(F.col("similarity") >= min_similarity - 1e-9)
    return near.join(wanted, "wanted").join(stored, "stored").select("seq", "search", "id", "name", "similarity")
