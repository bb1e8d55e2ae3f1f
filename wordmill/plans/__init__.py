"""The jobs: sentiment, keywords, ad analytics, feed quality, approximate answers and models.

Each query is a function ``(spark, folder)`` over a folder of input tables; the
DataFrame-level functions it is built from can be called on any frames."""
