"""CLI entry point. Run ``python -m domewatch``, or pass this file to ``spark-submit``."""

from domewatch.cli import main

if __name__ == "__main__":
    main()
