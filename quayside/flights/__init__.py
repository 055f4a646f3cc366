"""Flight data: monthly archive ingestion, the flights table, delay and traffic reports, and a delay model."""
