"""skyrank: flight on-time analytics on Spark.

The library cleans raw flight records, ranks airlines, weekdays, carriers,
destinations and routes by on-time performance, finds the least-delayed
two-leg trips, publishes flights as JSON messages and keeps the rankings
current over a message stream with Structured Streaming.

Layout:

* ``functions``  column expressions (text parsing, flight labels, JSON codecs)
* ``operators``  DataFrame -> DataFrame building blocks (filters, counts, top-k, legs)
* ``sources``    readers and writers at the edges (CSV, messages, keyed tables)
* ``plans``      end-to-end batch jobs over a folder of tables
* ``streaming``  Structured Streaming jobs over the flight message stream
"""

__version__ = "0.1.0"
