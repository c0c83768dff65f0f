"""Structured Streaming jobs that update outputs as files arrive and resume from a checkpoint."""
