"""Payment ingestion and export: loading, parsing, validation and id assignment."""
