"""tessera: species-range and protected-area overlay analytics on Spark.

Polygon layers are cut into grid cells, joined on the cell number and measured exactly per cell, so every
spatial job is an ordinary Spark plan of scans, shuffles, joins and aggregations. Geometry arithmetic runs
on executors in Arrow batches (see :mod:`tessera.functions`).
"""

__version__ = "0.1.0"
