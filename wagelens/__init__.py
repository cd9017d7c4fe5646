"""Pay analytics for Chinese job postings on Apache Spark."""

__version__ = "0.1.0"
