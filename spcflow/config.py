"""Default parameters shared by the batch and streaming jobs."""

# Sliding baseline windows: length and slide, as Spark interval strings.
WINDOW_LENGTH = "5 minutes"
WINDOW_SLIDE = "1 minute"
# Event-time lateness allowed by the streaming jobs before a window closes.
WATERMARK_DELAY = "10 minutes"
# Control limits are mean +/- SIGMA deviations; the z-score flag uses Z_THRESHOLD.
SIGMA = 3.0
Z_THRESHOLD = 3.5

# Isolation forest: number of trees, rows per tree, share of rows flagged, seed.
FOREST_TREES = 100
FOREST_SAMPLE = 256
FOREST_CONTAMINATION = 0.05
FOREST_SEED = 42

# Topic names used by the telemetry job (flow A) and the sensor job (flow B).
TELEMETRY_TOPIC = "iot-sensor-stream"
ANOMALY_TOPIC = "dead-letter-queue"
READINGS_TOPIC = "iot-sensor-payloads"
ENRICHED_TOPIC = "sensors-clean-metrics"
SENSOR_DEAD_LETTER_TOPIC = "sensors-dead-letter"

# Largest number of rows a derived side (baselines, per-group statistics) may have before
# a join stops broadcasting it and falls back to a shuffled join.
BROADCAST_MAX_ROWS = 1_000_000

# Salts of a shuffled or streaming join of readings to their window baselines: one hot key's
# readings are spread over this many partitions (the baseline side is replicated as often).
JOIN_SALT_BUCKETS = 8
