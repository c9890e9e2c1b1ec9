"""eventlens: event-stream analytics as PySpark DataFrame and Structured Streaming jobs.

Subpackages: ``sources`` (typed readers), ``functions`` (column expressions),
``operators`` (reusable DataFrame operators), ``plans`` (ready-made jobs over
a folder of tables), ``streaming`` (the jobs on streams), ``sinks`` (replay-safe
outputs) and ``jobs`` (runnable jobs with input and output locations).
"""

__version__ = "0.1.0"
