"""citydesk: service-request analytics as Spark DataFrame jobs.

Raw request extracts (22 string columns) are cleaned into a typed staging
relation, summarised into marts, profiled, tested and served to dashboards.
Every operation is a function from DataFrames to a DataFrame, so Catalyst
plans each job as a whole and the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
