"""feedloom: ingest, reshape and publish business feeds with Spark.

The package turns raw landed feeds (nested CRM documents, API response pages,
call-centre and ad CSV exports, spreadsheet grids, run history and operational
messages) into typed, audited tables. Every job is a function of DataFrames
that Spark plans and runs; only bounded facts (a header row, column names,
array widths) ever reach the driver.

Layout:
  sources    reading landed tables and files, response envelopes and page
             assembly, export rows, grids
  functions  column expressions: header naming, null tokens, text-to-type
  operators  reusable DataFrame operators: flatten and widen, latest-per-key,
             publish modes (append, refresh, upsert, day slice, new days),
             published tables, sinks, skew-proof version tracking
  plans      the feed jobs and reports, one function per published result
  streaming  Structured Streaming forms of the file-driven jobs
"""

__all__ = ["session"]
