"""brewlake: a PySpark library for paged brewery-catalogue data.

Raw pages fetched from a paged REST source are landed as dated files (bronze),
cleaned and deduplicated into a location-partitioned Parquet table (silver),
counted per type and location (gold), and checked layer by layer. Every step
is a DataFrame function, so callers compose them with ``df.transform`` and let
Catalyst plan the whole chain.
"""

__version__ = "0.1.0"
