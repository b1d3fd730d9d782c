"""DataFrame transformations for cleaning, auditing, profiling and success analysis."""
