"""Clinical derivations and reports, organised by subject area.

In each package, ``jobs`` contains the entry points, which take a SparkSession and an input
directory. The other modules contain the underlying DataFrame transformations, and ``sql``
provides reference SQL implementations that the tests compare against.
"""
