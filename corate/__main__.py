"""CLI entry point. Run with ``python -m corate``, or pass this file to ``spark-submit``."""

from corate.cli import main

if __name__ == "__main__":
    main()
