"""Structured Streaming jobs: the order fact, the monthly report and new
people kept current as source rows arrive.

Micro-batches are merged with ``foreachBatch`` into versioned tables. Each
batch commits one version named after its batch id, after all of its tables
are written; a batch replayed after a failure finds its version committed
and is skipped, so every batch is applied exactly once. Results do not
depend on arrival order: a late row updates or inserts exactly as it would
have in order.
"""
