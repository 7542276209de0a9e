"""spcflow: statistical process control and anomaly detection on sensor telemetry, on Spark.

The package turns raw message-broker records (JSON telemetry and sensor readings) into typed
rows, builds sliding-window baselines with three-sigma control limits, scores readings with
SPC, z-score and isolation-forest detectors, and routes the results to topics, tables and a
partitioned dead-letter archive. Every operator is a plain ``DataFrame -> DataFrame`` function
that works the same on batch and streaming inputs.
"""

__version__ = "0.1.0"
