"""A Spark lakehouse for monthly scrapes of short-stay listings, joined with census and geography data."""

__version__ = "0.1.0"
