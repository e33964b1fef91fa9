"""Airline on-time analytics on Spark.

The package cleans raw on-time flight files, checks their quality, loads a star
schema, and answers punctuality, delay-cause, rotation, route-graph and
delay-risk questions as DataFrame, Spark SQL, MLlib and Structured Streaming jobs.

Layout:
    sources    -- table readers, declared schemas, writers for the star tables
    functions  -- column expressions (parsing, tiers, labels)
    operators  -- DataFrame -> DataFrame building blocks
    plans      -- jobs that tie operators to stored tables (loads, presets, queries)
    streaming  -- incremental refresh and per-file quality on landed files
"""

__version__ = "0.1.0"
