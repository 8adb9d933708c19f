"""Batch jobs. Each writes its tables under an output directory and is safe to rerun."""
