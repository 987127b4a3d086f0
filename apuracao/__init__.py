"""Spark jobs for municipal election analysis.

The library reads polling-section vote counts and a candidate registry, totals
votes by municipality, attaches candidate gender, computes vote shares and
compares groups of municipalities with descriptive statistics and two-sample
tests.  Every job is a DataFrame plan: Spark scans, shuffles and aggregates the
data, and no job gathers an input-sized table on the driver.

Subpackages:

* ``functions``  column expressions (shares, rounding, gender flags, p-values)
* ``sources``    Parquet tables, delivered ``;``-separated vote files, CSV sinks
* ``operators``  reusable DataFrame operators (lookups, ordered running totals,
                 exact group statistics, two-sample tests, resampling)
* ``plans``      the analyses themselves, one function per result table
* ``streaming``  the same totals kept current over a stream of vote rows
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
