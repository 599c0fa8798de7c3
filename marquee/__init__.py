"""marquee: rating analytics and recommendations as Spark DataFrame operators.

The package loads rating histories and a film catalogue, validates and ingests
submitted ratings with Structured Streaming, fits and evaluates matrix
factorisation models, publishes each user's top titles, mines titles that are
liked together, and builds reporting tables. Every operator takes and returns
DataFrames (or starts a streaming query) so that Catalyst plans the work.

Subpackages:

* ``functions`` - column expressions (parsing, validation, text, formatting).
* ``sources``   - table loaders, file and JDBC readers/writers, tables kept by micro-batches.
* ``operators`` - cleaning, splitting, modelling, ranking, metrics, reports.
* ``streaming`` - ingest and stateful streaming jobs.
* ``plans``     - end-to-end jobs that take a folder of tables.
"""

__version__ = "0.1.0"
