"""Sources and sinks: warehouse tables, raw CSV ingest, versioned stores, exports."""
