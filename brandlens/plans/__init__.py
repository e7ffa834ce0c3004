"""Named jobs over a folder of input tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir/<name>.parquet`` and returns its result as a DataFrame.  Jobs
with side effects (topics, dead letters, the history table, the outbox, the
registry) write under the session's working folder (``spark.checkpoint.dir``)
and return what they wrote, read back.
"""
