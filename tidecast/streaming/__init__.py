"""Structured Streaming jobs that incrementally update a ``StoredTable`` or append to a log.

Tables accept arbitrarily late data, so there are no watermarks and state is not evicted. On a
cluster, start the session with ``table_stream.ROCKSDB_STATE_SETTINGS``, as the CLI does.
"""
