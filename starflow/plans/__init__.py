"""The stages of the warehouse's ETL, from raw rows to a committed load."""
