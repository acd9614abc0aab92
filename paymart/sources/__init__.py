"""Where data comes from and goes to: Parquet tables, CSV files and the catalog."""
from paymart.sources.tables import read_batches, read_feed, read_staging, read_table

__all__ = [
    "read_batches",
    "read_feed",
    "read_staging",
    "read_table",
]
