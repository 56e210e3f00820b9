"""End-to-end jobs. Each takes its inputs and an output location, writes its results and reports a run summary."""
