"""DataFrame transforms: cleaning, features, scoring, metrics and reports."""
