"""Data sources and sinks: topics, the raw lake, warehouse tables and document stores."""
