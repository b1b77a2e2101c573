"""Models trained on events or event aggregates."""
