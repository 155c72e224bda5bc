"""Feed definitions and readers for delivered tables and raw text formats."""
