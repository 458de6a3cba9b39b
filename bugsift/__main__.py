"""CLI entry point for ``python -m bugsift`` and ``spark-submit``."""

from bugsift.cli import main

if __name__ == "__main__":
    main()
