"""Clean, explore, model and price scraped housing listings on Spark."""

__version__ = "0.1.0"
