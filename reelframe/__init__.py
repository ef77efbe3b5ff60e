"""reelframe: film-catalog ETL, analytics and recommendation as Spark DataFrame jobs.

Sub-packages:

* ``sources``   -- readers for the delimited dumps and landed API records, and table sinks.
* ``functions`` -- ``Column -> Column`` helpers (text folding, list parsing, decade labels).
* ``operators`` -- ``DataFrame -> DataFrame`` operators (filters, joins, aggregates, top-k).
* ``plans``     -- end-to-end table builds composed from the operators.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
* ``jobs``      -- runnable jobs taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
