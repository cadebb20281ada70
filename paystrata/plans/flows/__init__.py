"""End-to-end warehouse pipelines, from raw input to gold."""
