"""The library's jobs. Each public job is a function of ``(spark, root)`` that reads the tables
under ``root`` and returns its result as a DataFrame; the building blocks below each job take
and return DataFrames so they can be reused on any source."""
