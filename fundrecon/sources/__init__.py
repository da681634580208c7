"""Table sources and sinks: the warehouse tables, landed position files and exports."""
