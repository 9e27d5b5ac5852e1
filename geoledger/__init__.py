"""geoledger: validation, storage and summaries of geolocated occurrence reports on Spark.

Every operation is a plain function over Spark DataFrames or Columns built from Spark's own
expressions, so Catalyst can push filters and prune columns into the scans and each job runs
partitioned across a cluster.
"""

__version__ = "0.1.0"
