"""Spark jobs over a film and TV ratings catalogue.

The package loads the catalogue's raw delivery files (a title file, episode
link shards, episode rating shards and a rating refresh feed), cleans them
once into typed tables, and computes the catalogue's reports as lazy Spark
DataFrames: rating distributions, genre shares, top titles, yearly trends,
per-season episode counts, episode rating paths, data-quality reports and the
current state of the rating feed.

Layout:

* ``sources``   -- readers for the raw files and writers for results.
* ``functions`` -- column expressions (number parsing, labels, formatting).
* ``operators`` -- reusable DataFrame operators (skew-safe ordering, top-k,
  histograms, shares, sketches, linear fits).
* ``plans``     -- the catalogue's queries, each a DataFrame function plus a
  ``run_*`` job that takes ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming jobs over landing files and the feed.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
