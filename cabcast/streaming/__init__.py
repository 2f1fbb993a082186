"""File-stream ingestion and the streaming refresh of the fact and marts."""
