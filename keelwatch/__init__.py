"""Company health scoring on Apache Spark.

Keelwatch turns statements, filings and report messages into Altman Z-Scores, peer benchmarks,
live leaderboards, labelled training sets and a price-gain classifier.
"""

__version__ = "0.1.0"
