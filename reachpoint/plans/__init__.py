"""End-to-end jobs, most of which write their results to an output directory."""
