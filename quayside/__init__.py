"""quayside: metadata-driven ingestion and reconciliation on Spark.

Deliveries land on file shares, senders declare what they sent and control
tables say what each feed should look like.  quayside turns the listing of
landed files, their contents and the control tables into DataFrames and
answers every question about them with one Spark plan: which deliveries are
valid, how many records and what balance each holds, whether they reconcile
with their declarations and contracts, and what curation, landing and table
loads write into an hour-partitioned lake.

Sub-packages:

* ``functions`` -- column expressions (value parsing, names, times of day).
* ``operators`` -- DataFrame -> DataFrame building blocks (measures, rules,
  curation, profiles, run logs, lake maintenance).
* ``sources`` / ``sinks`` -- readers and writers for files, JDBC and catalog.
* ``plans`` -- end-to-end jobs over a folder of estate tables.
* ``streaming`` -- Structured Streaming variants of the landing and rule jobs.
"""

__version__ = "0.1.0"
