"""Reports on channels, categories, topics and growth."""
