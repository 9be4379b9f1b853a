"""Jobs that prepare text, page archives and embeddings for training language models."""
