"""DataFrame operators: network topology, routing, rerouting and fleet telemetry."""
