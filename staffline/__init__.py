"""staffline: workforce analytics on Apache Spark.

Cleans raw HR extracts, checks data quality, builds attrition and
compensation marts, produces payroll and workforce reports, computes
descriptive statistics, trains an attrition-risk model and scores pay-raise
scenarios. Every job is a function from DataFrames to a DataFrame, so each
one stays a lazy Spark plan until the caller runs it.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
