"""Models trained on link telemetry and change volumes."""
