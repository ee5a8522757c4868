"""Incremental loads on Structured Streaming.

Sources are folders that landed files are delivered into; every query keeps
its progress in a checkpoint folder, so a stopped query restarts where it
left off.  Sinks are exactly-once: either Spark's file sink (whose commit
log ignores files of unfinished batches) or a batch log where each
micro-batch overwrites its own ``batch_id`` partition, so a replayed batch
replaces rather than repeats its output.
"""
