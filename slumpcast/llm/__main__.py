"""Corpus CLI entry point for ``python -m slumpcast.llm`` and ``spark-submit``."""

from slumpcast.llm.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
