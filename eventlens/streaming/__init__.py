"""Structured Streaming forms of the jobs.

* ``jobs``: each job over a table folder read as a stream, run to completion
  with ``availableNow`` and checkpointed for restarts.
* ``stateful``: per-key processors on ``applyInPandasWithState``.
* ``runner``: working folders under ``spark.checkpoint.dir`` and the run loop.
"""
