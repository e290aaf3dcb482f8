"""dialtone: call-record analytics and table maintenance on Spark.

The package works on five core tables (cities, plans, customers, contracts,
calls) and five change inputs (call_batch, call_changes, contract_changes,
id_changes, delete_requests).  Every operator is a function from DataFrames to
DataFrames built from Spark's own column expressions, so Catalyst plans it and
the work is spread over the cluster.
"""

__version__ = "0.1.0"
