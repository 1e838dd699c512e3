"""Structured Streaming versions of the incremental jobs.

Every sink is written per micro-batch with ``foreachBatch`` into a fresh
folder, followed by a commit record keyed by the batch id. A batch that is
replayed after a restart finds its record and writes nothing, so together
with the query checkpoint (source offsets and aggregation state) each input
row is reflected exactly once, and no output is ever replaced.
"""
