"""civitally: reporting tables for culture statistics on Spark.

Turns messy periodic grant returns, school activity logs, press feeds and
weekly social figures into publishable reporting tables.  Every step is a
DataFrame -> DataFrame function, so a report is a lazy Spark plan that
Catalyst optimises as a whole.

Layout:
  sources    table schemas, readers and writers (parquet, CSV, workbooks, layouts)
  functions  column expressions (label cleaning, numbers, list text, dates, labels)
  operators  reusable DataFrame operators (cleaning, joins, fuzzy matching,
             aggregates, reshaping, time series, sketches, graph clustering)
  plans      the end-to-end reports and publishing jobs
  streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
