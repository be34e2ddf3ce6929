"""roadpulse: phone and vehicle telemetry analytics on Spark.

Phones post JSON envelopes of sensor readings. The jobs in this package
validate and key them, align readings into wide per-session frames, detect
crashes with a force threshold or a decision tree, suppress repeated alerts,
archive frames as time-series points and as an evolving relational table,
and answer fleet questions (latest vehicle state, trails, dashboards).

Layout:

* ``sources``    declared schemas and readers for the landed tables
* ``functions``  column expressions (JSON kinds, exact time text, line protocol)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      whole jobs that read a folder of tables and return a result
* ``streaming``  the same jobs as resumable Structured Streaming queries
"""

__version__ = "0.1.0"
