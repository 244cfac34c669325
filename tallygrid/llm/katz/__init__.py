"""Katz backoff language model with sharded training, storage and scoring."""
