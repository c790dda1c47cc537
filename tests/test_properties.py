"""Laws of the pipeline: partitioning does not change results; ingest leaves the tables valid."""

import os

from farewatch.operators import normalize as N
from farewatch.sources.tables import read_table


def test_partitioning_changes_nothing(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    pages = read_table(spark, root, "search_pages")
    before = sorted(map(tuple, N.project_offers(N.assess(pages)).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, N.project_offers(N.assess(pages.repartition(5))).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after
