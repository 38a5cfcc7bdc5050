"""Rate-sheet normalisation on Spark.

Turns ocean-freight contract rate sheets (one row per lane and charge, one price
text per container type) into clean import tables: cell corrections, the
CY/CY-FAK-per-container filter, price parsing, terminal-handling labels, the
wide per-lane import report, port codes and contract details, plus the quality
checks a rates desk runs around them. Every job is a DataFrame plan over
whole tables; see ``ratedesk.plans`` for the named jobs.
"""

__version__ = "0.1.0"
