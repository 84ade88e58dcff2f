"""cropscope: cropland classification from radar and optical satellite time series on Spark.

The library turns raw per-site observations into spectral indices, per-site statistical and
seasonal features, labels sites from surveyed points through an exact nearest-neighbour join,
trains and cross-validates a class-weighted boosted-tree classifier, explains it with SHAP
values and scores requested sites. Every step is a DataFrame or MLlib job.
"""

__version__ = "0.1.0"
