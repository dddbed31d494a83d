"""Spark jobs for a music service's listening analytics.

``sources`` reads and writes data, ``functions`` contains column expressions, ``operators`` contains
reusable DataFrame transformations, ``plans`` the batch jobs and ``streaming`` the streaming jobs.
"""

__version__ = "0.1.0"
