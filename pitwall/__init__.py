"""pitwall: race timing analytics on Spark.

Turns landed lap tables of many racing series into tyre-stint summaries,
per-driver race features, a random-forest model of finishing position and
ranked predictions for coming races, all as DataFrame jobs over every race at
once.
"""

__version__ = "0.1.0"
