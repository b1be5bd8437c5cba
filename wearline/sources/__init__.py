"""Readers and writers: archives, text files, staging CSV, the warehouse and databases."""
