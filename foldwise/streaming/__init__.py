"""Streaming jobs that update predictions, models and error metrics as files arrive."""
