"""CLI entry point for ``python -m shopfloor`` and ``spark-submit``."""

from shopfloor.cli import main

if __name__ == "__main__":
    main()
