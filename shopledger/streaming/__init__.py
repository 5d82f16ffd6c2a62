"""Incremental versions of the cleaning, aggregation and ingestion jobs.

Each job reads new files of a landing folder as a Structured Streaming
source and keeps its progress (source offsets, operator state, sink commits)
in a checkpoint folder, so a restart neither repeats nor skips input:

* clean lines go to a Parquet file sink, which commits each micro-batch
  exactly once through its own log;
* running aggregates (per date and hour, per customer, headline totals) are
  stateful streaming aggregations without a watermark, because late lines,
  even weeks late, must still count in their own period; every micro-batch
  writes the groups it changed into a fresh attempt folder of its batch, a
  batch already committed is not written again, and readers take each
  group's newest row from the committed batches; every
  ``compact_every`` batches a snapshot of the newest rows is written, so a
  reader folds one snapshot and at most ``compact_every`` batch folders;
* exact distinct counts use stateful de-duplication (each key is emitted
  once, the first time it is seen);
* workbook uploads are decoded once per micro-batch and the batch's lines
  and unreadable-file records are written to batch-id folders.

The jobs run with ``trigger(availableNow=True)`` by default (process what is
there, then stop), which suits scheduled runs; pass ``available_now=False``
and a processing-time trigger for an always-on stream.
"""
