"""Structured Streaming jobs: stateful folds, closed windows and loads."""
