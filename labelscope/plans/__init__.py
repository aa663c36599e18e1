"""End-to-end jobs over the exam, search-log and prediction tables."""
