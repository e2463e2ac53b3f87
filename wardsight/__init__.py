"""Hospital operations analytics on Spark: from landed CSV files to curated KPIs, reports and models."""

__version__ = "0.1.0"
