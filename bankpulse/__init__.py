"""Digital-banking engagement analytics on Spark.

DataFrame operators and report plans that measure how a bank's customers use its
digital channels: login and channel profiles, activity cohorts, personas, campaign
conversion and fee attribution, written for Spark's optimiser and executed at scale.
"""

__version__ = "0.1.0"
