"""CLI entry point for ``python -m slumpcast`` and ``spark-submit``."""

from slumpcast.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
