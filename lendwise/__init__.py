"""lendwise: data-quality and loan analytics on Spark DataFrames.

The package catalogues raw loan datasets, learns and checks data-quality
rules, cleans raw borrower and loan records, and builds lending reports
(approval rates, regional trends, purpose trends, risk and return), in batch
or as landing files arrive.

Layout:

* ``functions``  -- column expressions (null tokens, id repair, number
  parsing, classification, display formats).
* ``sources``    -- readers and sinks (raw tables, CSV, replaced tables,
  validation history).
* ``operators``  -- DataFrame-to-DataFrame jobs (profiling, catalog, rules,
  validation, cleaning, marts, audits, versions, sketches).
* ``plans``      -- end-to-end jobs that read a folder of tables and return
  one result each.
* ``streaming``  -- Structured Streaming jobs over landing files.
"""

__version__ = "0.1.0"
