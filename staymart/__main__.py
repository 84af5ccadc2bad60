"""CLI entry point for ``python -m staymart`` and ``spark-submit``."""

from staymart.cli import main

if __name__ == "__main__":
    main()
