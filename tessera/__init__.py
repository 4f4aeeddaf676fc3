"""tessera: tabular analysis and statistical learning as Spark DataFrame jobs.

Subpackages
-----------
sources    reading tables and files, ingest with validation and quarantine
functions  column expressions: strings, dates, conditionals, hashing, distributions
operators  DataFrame -> DataFrame operators: wrangling, summaries, charts,
           resampling, models, evaluation, embeddings, clustering, spatial
plans      the named analyses, each a function of (spark, data_dir)
streaming  Structured Streaming versions of the feed analyses
"""

__version__ = "0.1.0"
