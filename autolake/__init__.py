"""autolake: Spark jobs for a car dealership's catalogue, clients, segments and scoring.

The package is organised as

* ``functions``  -- Column expressions (parsing, recoding, rounding, JSON bodies);
* ``operators``  -- DataFrame -> DataFrame building blocks (cleaning, profiling, joins, ids);
* ``sources``    -- readers, writers and catalog declarations (CSV, Parquet, tables, views);
* ``models``     -- MLlib feature preparation, segmentation, classifiers and evaluation;
* ``plans``      -- the jobs that compose the above into end products;
* ``streaming``  -- Structured Streaming jobs for scoring requests.
"""

__all__ = ["functions", "operators", "sources", "models", "plans", "streaming"]
