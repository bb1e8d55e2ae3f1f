"""wordmill: sentiment scoring and keyword extraction over large text collections, on Spark.

The library is a set of DataFrame-in, DataFrame-out functions:

* ``wordmill.sources``   read raw delimited lines, word lists and dictionaries; write text results
* ``wordmill.functions`` column expressions: field splitting, tokenizing, time parsing, stemming
* ``wordmill.operators`` reusable relational steps: lexicon joins, stop-word removal, dense
  numbering, nearest-dictionary-word search, sketches, tf-idf, set similarity, models
* ``wordmill.plans``     the end-to-end jobs built from those steps (sentiment, keywords, feed
  quality, ad analytics)
* ``wordmill.streaming`` incremental versions that follow files as they land
"""

__version__ = "0.1.0"
