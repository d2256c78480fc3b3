"""orderweave: order-integration jobs on Spark.

Turns tables and streams of legacy-encoded XML order messages into validated,
consecutively numbered order rows and receipt files, dispatches unsent orders
as shipments, and reports every message and run through result,
reconciliation and audit tables.

Layout:

* ``sources``   - table schemas and readers (Parquet, files, streams)
* ``functions`` - Column expressions shared by the jobs (blank test, ids, charsets)
* ``operators`` - DataFrame-to-DataFrame building blocks
* ``plans``     - whole jobs: read the tables under a folder, compose operators
* ``streaming`` - Structured Streaming versions of the intake, dispatch and log jobs
"""

__version__ = "0.1.0"
