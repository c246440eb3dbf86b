"""slaclock: issue-tracker SLA analytics on Spark.

Raw issue exports and a public-holiday feed go in; typed Silver and Gold
issue tables, business-hour resolution times, SLA verdicts and compliance
reports come out.  Every job is a chain of DataFrame transformations, so
Catalyst plans it and the work is spread over the cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
