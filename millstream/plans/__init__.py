"""Named jobs over a folder of tables.

Each public function takes ``(spark, tables)``, where ``tables`` is a folder
holding ``envelopes.parquet``, ``sensors.parquet``, ``feeds.parquet`` and
``samples.parquet``, and returns the job's result as a DataFrame.  Jobs that
store tables or run streams write under the session's shared folder
(``spark.checkpoint.dir``).
"""
