"""CLI entry point for `python -m ordermart` and `spark-submit`."""

from ordermart.cli import main

if __name__ == "__main__":
    main()
