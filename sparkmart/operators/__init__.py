"""DataFrame building blocks: dedupe, tests, checks, loads, history, artifacts, reports."""
