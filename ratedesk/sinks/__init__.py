"""Writers: routed tables, per-sheet exports, lookup snapshots, workbook files."""
