"""Analytical reports, implemented as DataFrame transformations.

`observations` is any DataFrame with the `schemas.OBSERVATIONS` columns that a function uses,
including snapshot file records. String comparisons are exact unless documented otherwise.
"""
