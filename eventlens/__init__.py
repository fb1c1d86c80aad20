"""eventlens: log and event analytics for online-game operators, built on Spark.

The package turns raw server logs, message-topic records, web access logs,
base-station presence logs, player rosters, profile documents and in-game chat
into typed tables and reports: daily new and active users, next-day retention,
top URLs per host, requests per province, dwell time per base station,
suspicious item-use bursts, word counts over chat streams, and more.

Layout:

* ``functions``  column expressions (parsing times, IPv4 numbers, URL hosts,
  tokens, integer checks) that stay inside Spark's generated code.
* ``sources``    loaders for tables, delimited logs, JSON documents and JDBC.
* ``operators``  DataFrame-to-DataFrame transforms, grouped by subject.
* ``streaming``  Structured Streaming ingest, windowed counts, state and sinks.
* ``plans``      ready jobs that bind the operators to a folder of tables.
"""

import sys

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value when Spark ships Python tasks.

    Python that runs on executors (per-partition functions, stream state
    functions, key/value writers) then carries its own code, so executors
    need PySpark, pandas and pyarrow but not this package installed.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    register = getattr(cloudpickle, "register_pickle_by_value", None)
    if register is not None:
        register(sys.modules[__name__])


_ship_with_tasks()
