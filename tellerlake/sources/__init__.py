"""Data sources and sinks: landing area, archive, warehouse tables and logs."""
