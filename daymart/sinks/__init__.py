"""Storing the star schema: Parquet tables at a location, or a JDBC database."""
