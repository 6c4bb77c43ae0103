"""Tabular Insights: business-table analytics on Spark DataFrames.

Sales growth and marketing funnels, workforce feature building, profiling,
hypothesis tests, feature preparation, class rebalancing and binary
classifier comparison, all expressed as Spark DataFrame plans.
"""

__version__ = "0.1.0"
