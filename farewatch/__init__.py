"""farewatch: rail fare history on Spark.

Builds station and route tables, plans time-zone-aware searches, turns landed
pages of nested search results into deduplicated journey and offer tables (in
batch or with Structured Streaming) and reports how each journey's price moves
as departure approaches. Every step is a DataFrame-to-DataFrame function built
from Spark's own expressions; I/O lives in ``farewatch.sources`` and
``farewatch.streaming``.
"""

__version__ = "0.1.0"
