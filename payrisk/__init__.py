"""Payment risk analytics on Spark.

Detection rules, weighted risk scoring, batch and streaming alerting, account
audit, data validation and fraud reports, all expressed as DataFrame jobs.
"""

__version__ = "0.1.0"
