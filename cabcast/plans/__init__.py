"""Models, marts, dashboard series, quality suites and the jobs that run them."""
