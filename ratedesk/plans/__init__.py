"""Named jobs: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the desk's Parquet tables (``rate_lines``, ``cell_patches``,
``contract_headers``, ``port_lookup``, ``sheet_cells``). Jobs read whole tables
and leave pruning and pushdown to Catalyst.
"""
