"""Writers: date-partitioned Parquet catalog tables, appends and partition listings."""
