"""starmart: a travel-arrivals star schema and its reports on Apache Spark.

Subpackages: ``sources`` (feed readers), ``functions`` (column decoders),
``operators`` (generic DataFrame operators), ``plans`` (tables, loads, joins,
reports, audits), ``streaming`` (file-stream jobs). ``runners`` holds
ready-to-run ``(spark, data_dir) -> DataFrame`` jobs.
"""
