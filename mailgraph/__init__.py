"""mailgraph: e-mail archive analytics on Spark.

Raw mail files become a clean message table; messages become a directed
who-writes-to-whom graph; the graph gets degrees, PageRank, betweenness,
clustering, communities and a 2-D map; sender-months get tone features,
anomaly scores and risk estimates; small flat tables feed a dashboard.
Every step is a DataFrame operator, so the work is partitioned and shuffled
by Spark and nothing large passes through the driver.
"""

__version__ = "0.1.0"
