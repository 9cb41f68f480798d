"""Incremental and streaming maintenance of ratings, signatures and statistics."""
