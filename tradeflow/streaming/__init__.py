"""Structured Streaming versions of the tick, bar, CVD, dedupe and late-trade jobs.

Every stream uses the same exactly-once pattern.  Each micro-batch is reduced
to partial aggregates (sums, counts, minima: values that combine exactly) and
written with ``foreachBatch`` into the store's partition ``batch=<batch id>``
with dynamic partition overwrite.  Spark replays a failed micro-batch with
the same id and the same input, so a replay rewrites the same partition; the
checkpoint records which input files have been taken, so a restart neither
loses nor repeats input.  No streaming state and no watermark are kept, so a
row that arrives days late is never dropped: it adds a partial row to its own
key.  Reading a store combines the partial rows of each key in one
aggregation; ordered results (running sums, tiers, z-scores) are computed
from that combined table at read time.  ``PartialStore.compact`` folds all
batches so far into a new committed version, after which reads take that
version plus only the newer batches, so read cost does not grow with the
number of micro-batches.
"""
