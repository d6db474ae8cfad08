"""Spark jobs for work-visa wage disclosure filings.

Ingest spreadsheet releases into Parquet, clean and annualise free-text wages,
select filings by occupation, keyword, petition type and state, and build
employer contact lists and cohort reports on Spark.
"""

__version__ = "0.1.0"
