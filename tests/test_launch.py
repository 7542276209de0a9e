"""The streaming launcher's arguments and Kafka options (no broker is contacted)."""

from __future__ import annotations

from spcflow.streaming.launch import kafka_sink_options, kafka_source_options, parse_args


def test_sensor_job_arguments():
    args = parse_args(["sensors", "--brokers", "b:9092", "--checkpoint-root", "/shared/cp"])
    assert args.job == "sensors"
    assert (args.input_topic, args.output_topic, args.dead_letter_topic) == (
        "iot-sensor-payloads", "sensors-clean-metrics", "sensors-dead-letter")
    assert kafka_source_options(args.brokers, args.input_topic) == {
        "kafka.bootstrap.servers": "b:9092", "subscribe": "iot-sensor-payloads",
        "startingOffsets": "latest"}
    assert kafka_sink_options(args.brokers, args.output_topic)["topic"] == "sensors-clean-metrics"


def test_telemetry_job_arguments():
    args = parse_args(["telemetry", "--brokers", "b:9092", "--metrics-path", "/t/m",
                       "--checkpoint-root", "/cp", "--starting-offsets", "earliest"])
    assert (args.input_topic, args.anomaly_topic, args.starting_offsets) == (
        "iot-sensor-stream", "dead-letter-queue", "earliest")
