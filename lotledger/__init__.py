"""Normalize, match and merge scraped art-auction lots on Spark."""
