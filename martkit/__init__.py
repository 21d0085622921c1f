"""Warehouse modelling and product analytics on Spark DataFrames.

``functions`` contains column expressions, ``operators`` DataFrame transformations, and ``sources``
all I/O. ``plans`` contains the batch jobs built on them, and ``streaming`` the streaming jobs.
"""

__version__ = "0.1.0"
