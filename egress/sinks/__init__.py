"""Writers for release outputs: CSV, typed bundles, other file formats, databases."""
