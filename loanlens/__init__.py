"""Loan-performance, loan-origination and card-transaction analytics on Spark.

The package is organised the way a Spark job is:

* ``sources``   - table readers, typed schemas, raw-file ingest and table layouts;
* ``functions`` - reusable ``Column`` builders (delinquency number, bands, ratios, UTC clock);
* ``operators`` - small DataFrame building blocks (share of total, ranked top-k, long form);
* ``plans``     - the named analytical queries, catalog checks, access scoping and the batch runner;
* ``streaming`` - Structured Streaming jobs over the card feed and the monthly performance files.

Every query is a lazy DataFrame plan; nothing is collected to the driver.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
