"""skyglow: Spark jobs for night-sky photometer telemetry.

Landed broker messages are decoded, screened and validated; registrations
keep a versioned device table; readings are thinned per device (decimation
and a look-ahead daylight filter), resolved to their device version and
stored. Counters, rejects and stall alarms are reported from the same
DataFrames, in batch and in Structured Streaming.

Every operator is a plain ``DataFrame -> DataFrame`` function, usable with
``df.transform``; query entry points taking ``(spark, tables_dir)`` live in
:mod:`skyglow.plans`.
"""

__version__ = "0.1.0"
