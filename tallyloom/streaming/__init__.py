"""Structured Streaming versions of the counting jobs.

Each job reads an input table as a stream of files, keeps its state in a checkpoint
below its output folder, and writes its results per micro-batch into partitions
named by batch id. A batch that is replayed after a failure overwrites its own
partition, and the checkpointed de-duplication state makes sure a line, edge or
point is taken once, so a stopped job resumes without losing or double-counting
input. Calling a job again with the same ``out_path`` resumes it.
"""
