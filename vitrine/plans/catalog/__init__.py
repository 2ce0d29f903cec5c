"""Jobs for garment catalog ingestion, profiling and similarity search."""
