"""Readers and writers: the rating log, legacy CSV exports, truth pairs, text sinks."""
