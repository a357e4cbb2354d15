"""End-to-end jobs.  Each public job is a function ``(spark, data_dir, ...)``
that reads the tables it needs from ``data_dir`` and returns a DataFrame;
jobs that write results put them in a fresh folder under the shared root
(see ``brindle.session``).  Jobs with an exact SQL statement of their result
carry it beside them as a ``*_SQL`` constant (DuckDB dialect, tables as
views under their own names); the tests compare the two."""
