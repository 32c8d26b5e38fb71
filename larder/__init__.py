"""larder: supply-chain analytics on Spark.

Cleaning, validation and quality scoring of sales, stock, delivery, weather
and promotion tables; KPI, performance and correlation marts; time-series
features and demand forecasts; stock policy, expiry and waste decisions;
distance and route metrics; log analytics; snapshot and incremental copies;
and Structured Streaming ingestion with windowed alerts.

Every operator is a function from DataFrames to DataFrames.  The jobs in
``larder.plans`` read the raw tables from a folder and compose operators.
"""

__version__ = "0.1.0"
