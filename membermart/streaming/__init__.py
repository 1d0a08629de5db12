"""Structured Streaming jobs over feeds that land as files.

Each job reads a landing folder as a file stream with a declared schema and
keeps its progress in a checkpoint folder, so a restart resumes after the
last committed micro-batch. Appends go to file sinks, which commit each
batch exactly once; merges run in ``foreachBatch`` and write with partition
or staged overwrites, so a batch replayed after a failure gives the same
table.
"""
