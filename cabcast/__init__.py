"""cabcast: taxi-trip and weather analytics on Spark.

Raw trip records and hourly weather reports are loaded, cleaned into fact and
dimension tables, joined into daily, hourly and trip-level marts, checked by
declared data tests and summarised for dashboards.  Every step is a DataFrame
function, so Catalyst sees one plan from the scan to the written table.

Layout:
  functions/  column expressions (time arithmetic, keys, units, categories, URLs)
  sources/    loading landed files, ledgers, stored tables and incremental upserts
  operators/  reusable table operators: data-quality checks and table utilities
  plans/      the models, marts, dashboard series and jobs built from them
  streaming/  file-stream ingestion and the streaming mart refresh
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
