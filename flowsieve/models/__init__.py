"""Encoding payments as feature vectors, and fitting, saving and explaining classifiers."""
