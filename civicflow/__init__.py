"""civicflow: Spark jobs for city service-request and traffic-accident records.

The package loads and validates delivered CSV extracts, merges them into
stored tables by key, reads and writes relational tables over JDBC, and
reports on seasonal accident counts, hot spots, response times and the
busiest and quietest calendar days of each neighbourhood.  Every job is a
composition of DataFrame operations that Spark plans and runs at scale.
"""

__version__ = "0.1.0"
