"""dailycast: daily demand analytics and next-day forecasting on Apache Spark.

Cleans raw daily uploads of many shop series under explicit data contracts,
joins them to a calendar under integrity guards, reports demand, audits
chronological splits, trains a median baseline and exact regression trees,
and scores frozen models in batch and as a stream.
"""

__version__ = "0.1.0"
