"""salesmart: a Spark-native sales warehouse and the analytics built on it.

Raw order, customer, product and geography extracts become typed staging
views, six dimensions and an order-line fact; the dashboard's figures are
DataFrame transformations over the star join of those marts.

Layout:

* ``sources``    reading raw tables with declared schemas, seeds, the mart store
* ``functions``  column expressions (decoders, money arithmetic, labels)
* ``operators``  staging models, marts, the star join and every analysis
* ``plans``      multi-step jobs: warehouse build, cached queries, dashboard
                 refresh, incremental fact merge
* ``streaming``  Structured Streaming jobs
* ``jobs``       one ``(spark, source_dir)`` function per named query
"""

__version__ = "0.1.0"
