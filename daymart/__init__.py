"""daymart: daily activity beside daily events, on Spark.

Reads raw activity logs (such as taxi and ride-hail trips) and a daily event file (such as
case counts), counts activity per source and day, lines both up by day, checks the result
and stores it as a star schema of three dimensions and one fact table.
"""

__version__ = "0.1.0"
