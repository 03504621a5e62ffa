"""Annual labour statistics: ingestion of published editions and unemployment reports."""
