"""ML models trained on warehouse tables. Training is deterministic regardless of file layout."""
