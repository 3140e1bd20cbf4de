"""Structured Streaming jobs that keep stock, balances and attendance current."""
