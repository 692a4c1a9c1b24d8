"""wildrange: conservation gap analysis of crop wild relatives on Spark.

From species checklists, occurrence records, garden collection inventories and
region polygons, the library cleans and matches taxon names, places records in
regions with a grid-indexed point-in-polygon join, and measures how much of each
species' native range is held in collections, together with regional richness,
endemism, hotspots and chart-ready summaries.

Every operation is a DataFrame transformation; jobs in :mod:`wildrange.jobs`
read the input tables from a folder and compose them.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside Spark tasks (Pandas UDFs, grouped
# map functions) are shipped by value, so executors need not have the package
# installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["jobs"]
