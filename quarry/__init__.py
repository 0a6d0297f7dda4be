"""quarry: analytics jobs over ratings, people, purchases, weather, text, graphs,
expenses, web logs and message streams, written as Spark DataFrame plans.

Layout:

* ``quarry.sources``   readers for delimited text, CSV and dictionaries; writers for reports.
* ``quarry.functions`` column expressions (tokenizers, number parsing, labels, arrays).
* ``quarry.operators`` DataFrame-to-DataFrame operators (aggregates, top-k, positions,
  graph search, item similarity, factorization, regression, sketches, user functions).
* ``quarry.plans``     end-to-end jobs: each reads the tables of a data folder and
  returns a DataFrame.
* ``quarry.streaming`` Structured Streaming jobs (hashtag windows, trending tags, ingest).
* ``quarry.cli``       ``python -m quarry JOB DATA_DIR``: run any job from a shell.
"""

__version__ = "0.1.0"
