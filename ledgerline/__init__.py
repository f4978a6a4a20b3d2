"""ledgerline: batch, file and stream data jobs expressed as Spark DataFrame plans.

The package is organised by what a data team reaches for:

* ``sources``   - readers for CSV, delimited text, JSON, Avro, whole files and message logs
* ``sinks``     - writers for partitioned CSV, JSON lines, one-file-per-key output and catalog tables
* ``functions`` - column expressions (text cleaning, dates, flags, JSON paths, rounding)
* ``operators`` - DataFrame -> DataFrame transforms (joins, rates, rankings, intervals, nesting)
* ``plans``     - named reports over a folder of Parquet tables, one function per report
* ``streaming`` - Structured Streaming versions of the per-batch, running and sliding reports
* ``jobs``      - the request load / response pipeline and table upkeep jobs

Every function builds a lazy plan; nothing is collected to the driver.
"""

__all__ = ["session", "tables"]
