"""Structured Streaming: sources, exactly-once sinks and the stream jobs.

Sinks used by the stream jobs:

* the Parquet file sink, exactly-once through its commit log, for append
  outputs such as ingested rows;
* ``BatchFolders``, a ``foreachBatch`` writer that stores each micro-batch
  in its own folder keyed by batch id and overwrites it when a batch is
  replayed after a failure, for update outputs and per-batch partials.

Update outputs are read back as the latest row per key, which is the table a
key/value store or a MERGE would hold.
"""
