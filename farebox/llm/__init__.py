"""Jobs that turn raw text tables into training data for language models."""
