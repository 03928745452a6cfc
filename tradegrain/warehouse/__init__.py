"""Jobs that load, maintain and audit the warehouse tables."""
