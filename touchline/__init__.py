"""Football match data on Spark: from raw season files to features, reports and draw forecasts."""

__version__ = "0.1.0"
