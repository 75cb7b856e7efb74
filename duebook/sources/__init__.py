"""Readers for the billing system's views in Parquet, a catalog or a relational database."""
