"""DataFrame -> DataFrame operators: cleaning, marts, windows, profiling, reports."""
