"""Reusable DataFrame operators.

* ``parse``: log parsers with a quarantine of malformed lines.
* ``windows``: pane-based sliding-window counts and per-window top-N.
* ``scan``: ordered running aggregates as a bucketed two-level prefix scan.
* ``watermark``: event-time watermarks and late-row routing over tables.
* ``timers``: re-arming timer chains, rising and above-baseline alerts, keyed notices.
* ``latest``: newest row per key.
* ``keyed``: caller-supplied folds and per-key processors.
"""
