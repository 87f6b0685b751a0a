"""Column expressions (text splitting, string hashing, time formatting) and the
paths for running caller-written functions."""
