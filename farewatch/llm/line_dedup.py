"""Removal of lines that many documents share, with levelled sorted runs of line hashes.

First, one count over all documents tells which long lines are shared. Their hashes then
go through the runs in batches, from the largest document ids down. A new batch is
merge-anti-joined with the runs, which leaves the lines that no document with a larger id
holds; these become a sorted run of their own, with the document that keeps each. Once
``fan_in`` runs of a level exist, they are merged into one run of the next level, so a
store of n batches holds about log(n) runs. Only hashes are shuffled for all this, and
each text once to meet the positions of its dropped lines.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farewatch.llm.storage import finished_tables
from farewatch.session import scratch_path

WHITE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at both ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE)), UPPER, LOWER)


def text_lines(text: Column) -> Column:
    """The lines between newlines; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, text_hash, pos, line`` (a 128-bit hash) of every line whose key has ``min_chars`` code points or more."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(text_lines(F.col("text"))))
    keyed = lines.where(F.char_length("col") >= min_chars).withColumn("key", line_key(F.col("col")))
    return keyed.where(F.char_length("key") >= min_chars).select(
        "doc_id", "text_hash", "pos", F.unhex(F.md5("key")).alias("line")
    )


class LineRuns:
    """The runs below one folder on shared storage.

    The name of a run tells its level and the batches it covers. A merged run
    takes the place of those whose batches it covers, and a run that was not
    written to its end does not count, so a listing of the folder is enough to
    go on after a restart.
    """

    def __init__(self, spark: SparkSession, folder: str, fan_in: int = 4, id_type: str = "bigint"):
        self.spark, self.folder, self.fan_in = spark, folder.rstrip("/"), fan_in
        self.schema = f"line binary, keeper {id_type}"

    def live(self) -> list[tuple[int, int, int, str]]:
        """``(first batch, last batch, level, name)`` of the runs in use, oldest first."""
        found = [(*map(int, name.split("-")[1:4]), name) for name in finished_tables(self.spark, self.folder)]
        runs: list[tuple[int, int, int, str]] = []
        for run in sorted(found, key=lambda r: (r[0], -r[1], r[3])):
            if not runs or run[0] > runs[-1][1]:
                runs.append(run)
        return runs

    def _write(self, run: DataFrame, first: int, last: int, level: int) -> None:
        name = f"run-{first}-{last}-{level}-{uuid.uuid4().hex}"
        run.repartition("line").sortWithinPartitions("line").write.parquet(f"{self.folder}/{name}")

    def _read(self, runs: list[tuple[int, int, int, str]]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*(f"{self.folder}/{r[3]}" for r in runs))

    def add(self, lines: DataFrame) -> None:
        """Add those lines (``doc_id, line``) of a batch that no earlier one holds; the largest ``doc_id`` keeps each."""
        runs = self.live()
        new = lines.join(self._read(runs), "line", "left_anti") if runs else lines
        batch = runs[-1][1] + 1 if runs else 0
        self._write(new.groupBy("line").agg(F.max("doc_id").alias("keeper")), batch, batch, 0)
        runs = self.live()
        while len(same := [r for r in runs if r[2] == runs[-1][2]]) >= self.fan_in:
            self._write(self._read(same), same[0][0], same[-1][1], same[0][2] + 1)
            runs = self.live()

    def keepers(self) -> DataFrame | None:
        """``line, keeper`` of every line added so far, each once; None without a batch."""
        runs = self.live()
        return self._read(runs) if runs else None


def _without_lines(text: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    rows = []
    for whole, positions in zip(text, dropped):
        lines = (whole or "").split("\n")
        gone = set() if positions is None else set(positions)
        kept = "\n".join(line for i, line in enumerate(lines) if i not in gone) if gone else whole or ""
        rows.append((kept, len(lines), len(gone)))
    return pd.DataFrame(rows, columns=["kept_text", "n_lines", "n_dropped"])


def drop_shared_lines(
    batches: Iterable[DataFrame], folder: str | None = None, min_chars: int = 40, min_docs: int = 5, fan_in: int = 4
) -> DataFrame:
    """Documents of all ``batches`` (``doc_id``, ``text``) without the lines that many of them share.

    Lines are compared by ``line_key``. A key of at least ``min_chars`` code
    points held by at least ``min_docs`` documents loses all its lines except
    those in the document with the largest ``doc_id`` that holds it. ``folder`` keeps
    the runs for later calls, whose documents then lose all lines that are in the runs;
    without it they live in scratch storage.

    Returns ``doc_id, kept_text, n_lines`` (before dropping) and ``n_dropped``, one
    row per input row. Null and empty texts have one empty line. Rows repeated
    under one ``doc_id`` count as one document, and so do all rows without a
    ``doc_id``, which never win a line against a row with one. Other columns are
    ignored.
    """
    batches = list(batches)
    spark = batches[0].sparkSession
    runs = LineRuns(spark, folder or scratch_path(spark, "line-runs"), fan_in, batches[0].schema["doc_id"].dataType.simpleString())
    hashed, ordered = scratch_path(spark, "line-hashes"), scratch_path(spark, "shared-lines")
    for batch in batches:
        long_lines(batch, min_chars).write.mode("append").parquet(hashed)
    lines = spark.read.parquet(hashed)
    per_document = lines.groupBy("line", "doc_id").agg(F.lit(1).alias("held"))
    shared = per_document.groupBy("line").agg(F.sum("held").alias("n_docs")).where(F.col("n_docs") >= min_docs).select("line")
    if (earlier := runs.keepers()) is not None:
        shared = shared.union(earlier.select("line")).distinct()
    lines.join(shared, "line").write.parquet(f"{ordered}/unordered")
    # Many ranges of ids, largest first, make few batches, so that each is written by many tasks.
    ranges = len(batches) * int(spark.conf.get("spark.sql.shuffle.partitions"))
    number = F.floor(F.spark_partition_id() * len(batches) / ranges).cast("int")
    by_id = spark.read.parquet(f"{ordered}/unordered").repartitionByRange(ranges, F.col("doc_id").desc_nulls_last())
    by_id.withColumn("batch", number).write.partitionBy("batch").parquet(f"{ordered}/batches")
    lines = spark.read.schema(StructType(lines.schema.fields).add("batch", "integer")).parquet(f"{ordered}/batches")
    for batch in range(len(batches)):
        runs.add(lines.where(F.col("batch") == batch))
    dropped = (
        lines.join(runs.keepers(), "line")
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
        .agg(F.collect_set("pos").alias("_dropped"))
    )
    docs = batches[0].select("doc_id", "text")
    for batch in batches[1:]:
        docs = docs.unionByName(batch.select("doc_id", "text"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    rebuilt = F.pandas_udf(_without_lines, "kept_text string, n_lines long, n_dropped long")
    return (
        docs.join(dropped, same, "left")
        .select("doc_id", rebuilt("text", "_dropped").alias("out"))
        .select("doc_id", "out.*")
    )
