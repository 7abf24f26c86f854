"""tablelearn: a PySpark-native library that takes raw tables through to evaluated models.

Subpackages:

* ``sources``   - readers with declared schemas for the article, people, rating and specimen
  tables, plus table writers.
* ``functions`` - column expressions: text cleaning and tokenising, vector columns, dates and
  seeded hashing.
* ``operators`` - reusable DataFrame operators: feed-repeat removal,
  distributed ranking and contiguous blocks, exact k-nearest-neighbour search and metrics.
* ``plans``     - the jobs themselves, each a function of ``(spark, root)`` returning a DataFrame.
* ``streaming`` - Structured Streaming versions of the article jobs.
"""

__version__ = "0.1.0"
