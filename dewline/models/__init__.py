"""Models trained on the sensor registry and the measurement log."""
