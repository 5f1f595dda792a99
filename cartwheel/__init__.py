"""cartwheel: retail data jobs on Apache Spark.

Batch and streaming jobs for an order warehouse, a recommender, a session
stream, keyed item tables, a REST crawl and a file landing zone.  Every job is
a DataFrame plan; Python runs inside tasks only where built-in expressions
cannot state the work.

Layout:

* ``sources``   - readers for tables, CSV, embeddings, API responses, listings
* ``functions`` - column expressions (session JSON, typed JSON, vectors)
* ``operators`` - DataFrame -> DataFrame transforms
* ``plans``     - whole queries and jobs: ``fn(spark, data_dir, ...)``
* ``streaming`` - Structured Streaming jobs
"""

__version__ = "0.1.0"
