"""Transform landed responses into video and channel rows, and build request worklists and run reports."""
