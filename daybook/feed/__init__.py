"""The JSON message feed: validation, exactly-once ingestion and schema drift."""
