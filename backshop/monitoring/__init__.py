"""Service metrics and logs: rates, dashboards, alerts and traces."""
