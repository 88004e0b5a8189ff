"""Jobs that prepare document tables for training language models."""
