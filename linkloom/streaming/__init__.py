"""Structured Streaming jobs that incrementally update a table as files arrive.

Each job has its own ``folder`` for its checkpoint and tables. Each run processes all files added
since the previous run, in micro-batches of at most ``files_per_batch`` files, and returns the
current table; run it from a scheduler. Late data is never dropped, so results are independent of
arrival order, batch boundaries and restarts.
"""
