"""Restartable jobs that compose operators and persist their output."""
