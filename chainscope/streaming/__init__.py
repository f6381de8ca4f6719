"""Structured Streaming jobs that keep ledger reports current as rows arrive.

Every job reads its inputs with ``readStream`` and maintains its result in
``foreachBatch``: each micro-batch appends its rows to a batch-partitioned
store, computes the change it makes to the result from those rows and the
rows stored before it, and merges only the changed keys into a versioned
output table.  Stores and outputs are keyed by the micro-batch id, so a batch
replayed after a restart (Structured Streaming re-runs the last uncommitted
batch) is recognised and skipped: nothing is counted twice or lost.
"""
