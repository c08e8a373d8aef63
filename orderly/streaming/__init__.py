"""Restartable Structured Streaming versions of the jobs.

Every job is a streaming DataFrame plan plus a sink with a checkpoint in
the shared folder, so a stopped or failed run resumes where it left off.
Runs use ``trigger(availableNow=True)``: process everything available,
then stop -- the same code runs continuously with a processing-time
trigger.

State notes: whole-row deduplication and the header-line join keep every
key they have seen, as the batch semantics require. Use the RocksDB state
store provider at scale, and the watermark-bounded variants
(``dedupe.within_watermark``, ``joins.time_bounded_order_join``) where
late data may be dropped. The number of shuffle partitions is fixed by the
first checkpoint of a query.
"""
