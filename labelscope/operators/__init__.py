"""DataFrame operators: preparation, encoding, scaling, splitting, profiling,
hypothesis tests, correlation, metrics, networks and search-log analysis."""
