"""Batch jobs that publish messages, write tables or save models."""
