"""panelcast: store-by-day sales analysis and forecasting on Spark.

The library is a set of lazy DataFrame operators (``panelcast.operators``),
column builders (``panelcast.functions``), table readers and writers
(``panelcast.sources``), a streaming ingest (``panelcast.streaming``) and
end-to-end jobs that take ``(spark, data_dir)`` (``panelcast.plans``).
"""

__version__ = "0.1.0"
