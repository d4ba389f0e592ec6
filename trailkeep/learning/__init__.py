"""Models trained on the logs: forecasts, query runtimes, peer groups, risks and role mining."""
