"""Models trained on past deals and LLM advice. Each is saved, reloaded for scoring and evaluated on later data."""
