"""PySpark jobs for workplace statistics and collaboration networks.

``functions`` provides column expressions; ``operators``, ``graph`` and ``models`` provide DataFrame
building blocks; ``sources`` handles I/O; ``plans`` and ``streaming`` compose them
into batch and streaming jobs.
"""

__version__ = "0.1.0"
