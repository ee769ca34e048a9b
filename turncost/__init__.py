"""turncost: intersection turn-cost analytics on Spark.

From intersection definitions, a directed road network and map-matched GPS trips,
the package estimates how many seconds vehicles take to pass each turning movement
of an intersection, averages that by hour of day and blends it into a stored table
of turn costs. Supporting jobs cover trip and archive lookups, traffic readings,
table maintenance and streaming ingestion. Every job is a DataFrame transformation.
"""

__all__ = ["schemas", "session"]
