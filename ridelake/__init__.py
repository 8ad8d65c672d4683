"""ridelake: a Spark-native lakehouse for polled city-bus feeds.

Raw replies of a bus tracker (line search, stops per line, vehicle positions
per line) are landed as bronze snapshots, flattened and typed into
date-partitioned silver tables, and joined into one gold table that pairs every
vehicle position with its line and that line's stops.  The same DataFrame
transformations run in batch jobs and in Structured Streaming, and a set of
fleet, network and feed-quality reports is built on top of them.

Subpackages:

* ``functions``  - column expressions (code parsing, time parsing, geodesy, JSON)
* ``sources``    - table and snapshot readers, feed-reply replay
* ``sinks``      - date-replacing table writers, snapshot landing, CSV export
* ``operators``  - reusable DataFrame -> DataFrame transformations
* ``plans``      - the jobs and reports, each a function of (spark, input root)
* ``streaming``  - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.3.0"
