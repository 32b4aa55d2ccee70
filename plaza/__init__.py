"""plaza: retail and social-network analytics on Spark DataFrames.

Reports, data-quality rules, request-processing jobs and change-feed jobs for
a social network whose members also buy in its shop. Every job is a function
from tables (a folder of Parquet files, or a mapping of DataFrames) to a
DataFrame; Spark plans and runs all of the work.
"""

from plaza.sources.catalog import Tables, open_tables

__all__ = ["Tables", "open_tables"]
