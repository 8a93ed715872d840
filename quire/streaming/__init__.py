"""Incremental loads with Structured Streaming: landed files are read as a
stream with a declared schema, progress and state live in a checkpoint, and a
restart resumes where the last committed micro-batch ended."""
