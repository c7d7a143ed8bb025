"""Batch analytics for motor-racing feeds on Apache Spark.

Dated deliveries of eight feeds (circuits, races, constructors, drivers,
results, pit stops, lap times, qualifying) are loaded into processed tables,
kept current by full reload, race-partition replacement or keyed upsert, and
turned into race results, championship standings, dominance reports and
lap-timing analyses. Everything is expressed with the DataFrame and SQL APIs so
that Catalyst plans it and the work scales out with the cluster.
"""

__all__ = ["session", "layout", "sources", "sinks", "functions", "operators", "plans", "streaming", "jobs"]
