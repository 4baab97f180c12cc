"""Long-running Structured Streaming jobs.

Each ``start_...`` function returns the active streaming query. ``interval_minutes`` sets the
trigger interval; if it is None, the query processes the available data and stops. Checkpoints are
kept in the store, so a restarted query resumes where it left off.

No watermarks are used, because late-arriving versions must always be processed. State therefore
grows with the number of reservations. It is kept in RocksDB unless the session configures another
state store provider.
"""
