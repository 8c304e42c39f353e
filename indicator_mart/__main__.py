"""CLI entry point for ``python -m indicator_mart`` and ``spark-submit``."""

from indicator_mart.cli import main

if __name__ == "__main__":
    main()
