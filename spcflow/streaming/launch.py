"""Command-line launcher of the streaming jobs over Kafka topics.

    python -m spcflow.streaming.launch sensors --brokers host:9092 \
        --input-topic iot-sensor-payloads --output-topic sensors-clean-metrics \
        --dead-letter-topic sensors-dead-letter --checkpoint-root /shared/checkpoints/sensors

    python -m spcflow.streaming.launch telemetry --brokers host:9092 \
        --input-topic iot-sensor-stream --anomaly-topic dead-letter-queue \
        --metrics-path /shared/tables/sensor_metrics --checkpoint-root /shared/checkpoints/telemetry

Each job reads its input topic from the latest offset (or ``--starting-offsets earliest``),
starts one checkpointed query per sink under the checkpoint root, and runs until any query
stops; a failure ends the process with a non-zero exit code. The Kafka connector must be on the
session's classpath (``spark.jars.packages``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from spcflow import config


def kafka_source_options(brokers: str, topic: str, starting_offsets: str = "latest"
                         ) -> dict[str, str]:
    """Options of a Kafka source subscribed to one topic."""
    return {"kafka.bootstrap.servers": brokers, "subscribe": topic,
            "startingOffsets": starting_offsets}


def kafka_sink_options(brokers: str, topic: str) -> dict[str, str]:
    """Options of a Kafka sink publishing to one topic."""
    return {"kafka.bootstrap.servers": brokers, "topic": topic}


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="spcflow.streaming.launch")
    jobs = parser.add_subparsers(dest="job", required=True)
    sensors = jobs.add_parser("sensors", help="validate, score and publish sensor readings")
    sensors.add_argument("--brokers", required=True)
    sensors.add_argument("--input-topic", default=config.READINGS_TOPIC)
    sensors.add_argument("--output-topic", default=config.ENRICHED_TOPIC)
    sensors.add_argument("--dead-letter-topic", default=config.SENSOR_DEAD_LETTER_TOPIC)
    sensors.add_argument("--checkpoint-root", required=True)
    sensors.add_argument("--starting-offsets", default="latest")
    telemetry = jobs.add_parser("telemetry", help="detect and route telemetry anomalies")
    telemetry.add_argument("--brokers", required=True)
    telemetry.add_argument("--input-topic", default=config.TELEMETRY_TOPIC)
    telemetry.add_argument("--anomaly-topic", default=config.ANOMALY_TOPIC)
    telemetry.add_argument("--metrics-path", required=True)
    telemetry.add_argument("--routed-path", default=None)
    telemetry.add_argument("--checkpoint-root", required=True)
    telemetry.add_argument("--starting-offsets", default="latest")
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start the chosen job's queries and wait until any of them stops."""
    from spcflow.sources.messages import read_message_stream
    from spcflow.streaming import jobs

    source = read_message_stream(
        spark, "", source_format="kafka",
        options=kafka_source_options(args.brokers, args.input_topic, args.starting_offsets))
    root = args.checkpoint_root.rstrip("/")
    if args.job == "sensors":
        queries = list(jobs.run_sensor_pipeline(
            source, "", "", root,
            output_format="kafka",
            output_options=kafka_sink_options(args.brokers, args.output_topic),
            dead_letter_format="kafka",
            dead_letter_options=kafka_sink_options(args.brokers, args.dead_letter_topic),
            available_now=False))
    else:
        routed = args.routed_path or f"{root}/routed"
        queries = [jobs.start_detect_and_route(
            source, routed, "", args.metrics_path, f"{root}/detect",
            anomaly_sink_format="kafka",
            anomaly_sink_options=kafka_sink_options(args.brokers, args.anomaly_topic),
            available_now=False)]
    jobs.await_any(queries)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"spcflow-{args.job}").getOrCreate()
    try:
        run(spark, args)
    except KeyboardInterrupt:
        return 0
    except Exception as error:
        print(f"spcflow {args.job} job failed: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
