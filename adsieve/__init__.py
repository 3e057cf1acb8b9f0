"""adsieve: screening job ads for fraud with Spark.

The package profiles raw ad tables, derives text and phrase features,
splits and rebalances labelled ads, trains and evaluates a cross-validated
random forest, and screens a stream of arriving ad files while keeping a
replay-safe registry of companies that post fake ads.

Layout:

* ``functions``  - ``Column`` builders (text features, company keys, lexicons)
* ``operators``  - ``DataFrame -> DataFrame`` building blocks
* ``sources``    - table, CSV, snapshot-store and model input/output
* ``streaming``  - Structured Streaming jobs over landing folders
* ``plans``      - whole jobs of ``(spark, data_dir)`` that read the tables
"""

__version__ = "0.1.0"
