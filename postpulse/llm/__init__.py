"""Operators that prepare text, web pages, conversations and embeddings for
training language models. Nothing else in the library depends on them."""
