"""Comment classification and abbreviation expansion models, and their training on Spark."""
