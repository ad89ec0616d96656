"""Sources and sinks: tables, file-backed topics and Kafka topics."""
