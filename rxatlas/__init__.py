"""rxatlas: a Spark-native small-area prescribing and deprivation atlas.

The package links monthly GP prescribing extracts, small-area deprivation
ranks, postcode lookups and air-quality readings into a practice-by-month
atlas of prescribing rates, then derives disparity ratios, rank correlations,
outliers, trend lines, boosted-tree models with tree Shapley attributions and
the tables behind maps and charts.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can push filters and projections into the scans and
the same code serves one region or a whole country.

Subpackages:

* ``functions``  column expressions (codes, rounding, dates, statistics)
* ``operators``  composable DataFrame operators
* ``sources``    readers, landing and sinks
* ``plans``      the composed jobs and one callable per named query
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
