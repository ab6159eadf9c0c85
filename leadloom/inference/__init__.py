"""LLM-based triage: prompting, reply validation and repair, and audits of the model's advice."""
