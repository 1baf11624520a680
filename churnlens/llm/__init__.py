"""Training-data operators: deduplication, filtering, language and token statistics for text corpora."""
