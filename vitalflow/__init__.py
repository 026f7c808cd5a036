"""vitalflow: Spark-native pipelines for wearable-device and activity data.

Raw landing feeds (device registrations, gym check-ins and a multiplexed
message log of heart-rate, workout and profile events) flow through raw
(bronze), cleaned (silver) and reporting (gold) tables.  Every operator is a
plain ``DataFrame -> DataFrame`` function built from Spark SQL built-ins, so
Catalyst plans it and the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
