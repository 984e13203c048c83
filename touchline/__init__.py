"""touchline: football match analytics on Apache Spark.

Batch and streaming jobs over match CSV lines and keyed JSON message topics:
cleaning, incident parsing, match/team/incident summaries, live player
statistics with team and match rollups, data-quality reports, and the
publishing of result tables.  Every job is expressed with DataFrame, Spark SQL
and Structured Streaming operators so that Catalyst plans it and the work
spreads over the cluster.
"""

__version__ = "0.1.0"
