"""CLI entry point for ``python -m tallyhouse`` and ``spark-submit``."""

from tallyhouse.cli import main

if __name__ == "__main__":
    main()
