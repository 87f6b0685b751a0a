"""Structured Streaming forms of the jobs: checkpointed, restartable runs over
folders of landing files."""
