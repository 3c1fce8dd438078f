"""Models built on flight history: delay risk, arrival delays, peer groups, traffic forecasts and tail number repair."""
