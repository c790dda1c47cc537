"""Table I/O with fixed schemas.

Delivered tables sit in a root folder as ``<name>.parquet``. The stored fare
tables (``stations``, ``routes``, ``journeys``, ``offers``, ``rejects``) live
in a :class:`TableStore`: one Parquet folder each, ``offers`` partitioned by
the UTC date of its observation and ``journeys`` by the UTC date of its
departure, so that readers with a date range prune whole folders.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from farewatch.functions.timefuncs import utc_date_of
from farewatch.schemas import DELIVERED, SEARCH_PAGES, STORED
from farewatch.session import checkpoint_root

OBS_DATE = "obs_date"
DEP_DATE = "dep_date"

# How each stored table takes new rows.
APPEND_TABLES = {"routes", "journeys", "offers", "rejects"}
SNAPSHOT_TABLES = {"stations"}
# Tables whose highest id is kept beside them, so that no ingest looks for it.
NUMBERED_TABLES = {"journeys", "offers"}
PARTITIONS = {"offers": [OBS_DATE], "journeys": [DEP_DATE]}
PARTITION_SOURCES = {OBS_DATE: "date", DEP_DATE: "departure"}


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``, on any store that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders below ``path`` that Spark wrote to their end."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(target):
        return []
    names = [status.getPath().getName() for status in files.listStatus(target)]
    return sorted(n for n in names if table_exists(spark, f"{path}/{n}/_SUCCESS"))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """No rows, planned by Spark itself: an empty Python list would start a Python worker per core."""
    return spark.range(0, 0, 1, 1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A delivered table ``<root>/<name>.parquet`` with its fixed schema."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    schema = DELIVERED.get(name)
    return conform(df, schema) if schema is not None else df


def read_search_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed result pages keyed by ``(scrape_ts, route, travel_date, page_no)``.

    Reads Parquet or JSON-lines landing files with the fixed page schema; the
    body stays a string and is parsed by the normalisation step, so a failed
    or malformed page still arrives as a row.
    """
    reader = spark.read.schema(SEARCH_PAGES)
    df = reader.json(path) if fmt == "json" else reader.parquet(path)
    return conform(df, SEARCH_PAGES)


def scan_routes(routes: DataFrame, route_ids: Iterable[int] | None = None) -> DataFrame:
    """All routes, or those whose id is in ``route_ids`` (unknown ids give no row)."""
    if route_ids is None:
        return routes
    return routes.where(F.col("id").isin([int(i) for i in route_ids]))


def _with_partitions(name: str, df: DataFrame) -> DataFrame:
    for part in PARTITIONS.get(name, []):
        if part not in df.columns:
            df = df.withColumn(part, utc_date_of(F.col(PARTITION_SOURCES[part])))
    return df


def _storage_schema(name: str) -> StructType:
    schema = STORED[name]
    extra = [StructField(p, DateType(), True) for p in PARTITIONS.get(name, [])]
    return StructType(schema.fields + extra) if extra else schema


class TableStore:
    """The stored fare tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        """The table with its fixed schema (plus ``obs_date`` / ``dep_date`` partition columns)."""
        df = self.spark.read.schema(_storage_schema(name)).parquet(self.path(name))
        return df.select(*[f.name for f in _storage_schema(name).fields])

    def create(self, name: str) -> None:
        """Create the table with its schema when absent."""
        if not table_exists(self.spark, self.path(name)):
            empty = empty_table(self.spark, _storage_schema(name))
            self._write(name, empty, "overwrite")

    def _write(self, name: str, df: DataFrame, mode: str) -> None:
        rows = conform(_with_partitions(name, df), _storage_schema(name))
        if name not in PARTITIONS:
            rows.write.mode(mode).parquet(self.path(name))
            return
        # Each task writes the folders of a range of dates, so there are few files per folder, and large dates are shared.
        tasks = self.spark.sparkContext.defaultParallelism
        rows = rows.repartitionByRange(tasks, *PARTITIONS[name], "id")
        rows.write.mode(mode).partitionBy(*PARTITIONS[name]).parquet(self.path(name))

    def _given_ids(self, name: str) -> DataFrame:
        noted = self.path(f"last_ids/{name}")
        return (self.spark.read.parquet(noted) if table_exists(self.spark, noted) else self.read(name)).select("id")

    def last_id(self, name: str) -> int:
        """The highest id given to a row of a numbered table, 0 for an empty one."""
        return self._given_ids(name).agg(F.max("id")).first()[0] or 0

    def _note_last_id(self, name: str, rows: DataFrame) -> None:
        # Noted before the rows are written: if that fails, ids are left out, but none is given twice.
        highest = self._given_ids(name).union(rows.select("id")).agg(F.coalesce(F.max("id"), F.lit(0)).alias("id"))
        highest.write.mode("append").parquet(self.path(f"last_ids/{name}"))

    def write(self, name: str, df: DataFrame) -> None:
        """Persist rows the way the table takes them.

        ``routes``, ``journeys``, ``offers`` and ``rejects`` are append-only.
        ``stations`` is replaced by a new snapshot; the rows are checkpointed
        first so that the snapshot may be derived from the table it replaces.
        """
        self.create(name)
        if name in NUMBERED_TABLES:
            self._note_last_id(name, df)
        if name in SNAPSHOT_TABLES:
            checkpoint_root(self.spark)
            frozen = df.checkpoint()
            self._write(name, frozen, "overwrite")
        else:
            self._write(name, df, "append")


def write_table(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` into the stored table ``name`` and return the table read back."""
    store.write(name, df)
    return store.read(name)


def seed_store(spark: SparkSession, root: str, store: TableStore, names=None) -> TableStore:
    """Load delivered history tables into those stored tables that are still empty.

    ``station_dim``, ``route_dim``, ``journey_hist`` and ``offer_hist`` become
    ``stations``, ``routes``, ``journeys`` and ``offers``.
    """
    mapping = {"stations": "station_dim", "routes": "route_dim", "journeys": "journey_hist", "offers": "offer_hist"}
    for name in names or list(mapping) + ["rejects"]:
        store.create(name)
        if name in mapping and store.read(name).isEmpty():
            store.write(name, read_table(spark, root, mapping[name]))
    return store
