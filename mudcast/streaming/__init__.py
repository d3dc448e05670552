"""Streaming jobs that incrementally update stored tables as input files arrive.

Each call processes the files added since the last call with the same ``out_dir``, then returns the
table. The queries are stateless: each micro-batch is merged with the stored rows of the partitions
it affects, so no watermark is needed and late data is never dropped. Results are determined by event
time, so they do not depend on arrival order, batching or restarts.
"""
