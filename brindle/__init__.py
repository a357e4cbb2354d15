"""brindle: keyed analytics, hash-collision candidate search and text
classification, written as Spark DataFrame, SQL and ML pipeline jobs.

Layout:

* ``sources``   -- declared table schemas, text, JSON Lines and folder readers.
* ``functions`` -- column expressions (tokenizers, hashes, vector maths).
* ``operators`` -- DataFrame-to-DataFrame building blocks (keyed sampling,
  row ids, collision search, metrics, de-duplication).
* ``plans``     -- end-to-end jobs over a data folder, each a function of
  ``(spark, data_dir)`` returning a DataFrame.
* ``streaming`` -- Structured Streaming versions of the counting and
  scoring jobs.
"""

__version__ = "0.1.0"
