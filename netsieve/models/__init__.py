"""Models trained on the fleet's designs, configs and telemetry."""
