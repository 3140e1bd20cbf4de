"""bobbin: back-office analytics for a garment maker, written as Spark DataFrame jobs.

The package turns the day-to-day records of a garment business (product catalog and its
upload feeds, supplier accounts, fabric and accessory stock, production lots and their stage
moves, attendance and piece rates) into set-based Spark jobs:

* ``bobbin.functions``  column expressions shared by every job (text cleaning, numbers, dates).
* ``bobbin.operators``  DataFrame -> DataFrame operators, one module per business area.
* ``bobbin.sources``    readers and writers: warehouse tables, CSV feeds and exports, versioned
  tables for upserts.
* ``bobbin.plans``      end-to-end jobs over a warehouse folder; each takes ``(spark, base_dir)``.
* ``bobbin.streaming``  Structured Streaming jobs that keep stock, balances and attendance current.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
