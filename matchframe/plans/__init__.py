"""End-to-end plans: view registration, the report script and the analysis notebook."""
