"""assetlens: data-asset quality scoring, valuation and identity upkeep on Spark."""

__version__ = "0.1.0"
