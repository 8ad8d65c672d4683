"""Structured Streaming jobs over the landed bronze position snapshots.

Every stream reads new snapshot files from the bronze folder with a declared
schema and applies the same DataFrame transformations as the batch jobs.
Progress lives in a checkpoint folder, so a restarted query resumes where it
stopped.  Sinks are either the exactly-once file sink or ``foreachBatch``
writes partitioned by ``batch_id`` and replaced by dynamic overwrite, so a
micro-batch that is executed again overwrites its own output instead of
adding to it.  No stream drops late rows: none sets a watermark.
"""
