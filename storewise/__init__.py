"""storewise: a Spark-native retail sales warehouse.

Flat sales deliveries (CSV drops or staging tables) are modelled as a star
schema of six dimensions and one sales fact, summarised into report marts,
audited, and published to Parquet, catalog tables or JDBC databases.
Everything runs as DataFrame plans so that Catalyst and adaptive query
execution choose the physical strategy on any cluster size.
"""

__version__ = "0.1.0"
