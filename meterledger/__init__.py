"""Shared-solar subscription ledger on Spark.

Reconciles the energy a distribution utility credits to consumer
installations with subscription plans, plant links and half-year tariffs,
and publishes statements, reports, JSON documents and streaming views.

Layout:

* ``sources``   - declared table schemas, readers and writers.
* ``functions`` - column expressions (key derivation, pt-BR kWh parsing,
  calendar buckets, exact money arithmetic).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - end-to-end jobs taking ``(spark, source_path)``.
* ``streaming`` - Structured Streaming jobs over landed utility files.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
