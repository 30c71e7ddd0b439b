"""Operators that prepare a text corpus for language-model training, and the jobs that run them."""
