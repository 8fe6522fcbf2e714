"""Structured Streaming jobs that keep results current while input arrives.

Every job reads an arriving table with ``readStream`` and writes through
``foreachBatch`` into folders partitioned by micro-batch id; a batch counts
once its attempt claims the batch id.  Spark's checkpoint records which
input each batch covered, so after a stop the interrupted batch is replayed
over the same input and either finds its claim (and is skipped) or writes a
fresh attempt and claims it: nothing is skipped or counted twice.
Re-delivered rows are dropped by a stateful ``dropDuplicatesWithinWatermark``
whose state lives in the same checkpoint.
"""
