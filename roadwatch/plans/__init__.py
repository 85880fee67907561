"""End-to-end jobs: file in, three result files out, in batch and as streams."""
