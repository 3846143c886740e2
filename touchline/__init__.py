"""Match, event and player analytics as composable Spark DataFrame jobs.

Subpackages:

* ``sources``   -- declared schemas, table readers and writers.
* ``functions`` -- column expressions shared by the jobs (cleaning, parsing, checksums).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks.
* ``plans``     -- end-to-end jobs that read tables from a folder and return results.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
