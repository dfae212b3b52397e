"""Structured Streaming jobs on the live event log.

Each ``start_*`` function takes a stream and an ``output`` directory and returns the running query.
Without a trigger ``interval``, it processes the available data and stops; with one, such as
``"1 minute"``, it keeps running. Restarting with the same directory resumes exactly where it
stopped.

Events can arrive weeks late and must not be dropped, so no job sets a watermark. State therefore
grows with the log and is stored on disk in RocksDB.
"""
