"""DataFrame-to-DataFrame steps of validating, packaging and publishing releases."""
