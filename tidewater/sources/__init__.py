"""Sources and sinks: table schemas, CSV exports, reports and saved models."""
