"""Readers: Parquet tables, workbook files, lookup snapshots and sheet grids."""
