"""Credit-risk and collections analytics for retail loan portfolios, built on Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` readers and writers,
``plans`` the batch jobs composed from them, and ``streaming`` the jobs that process files as they arrive.
"""

__version__ = "0.1.0"
