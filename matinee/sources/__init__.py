"""Data sources and sinks: source files, datasets, warehouse tables and intermediate results."""
