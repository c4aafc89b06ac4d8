"""Turn collected posts, news and address data about municipalities into clean tables on Spark."""

__version__ = "0.1.0"
