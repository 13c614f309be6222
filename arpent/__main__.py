"""CLI entry point for `python -m arpent` and `spark-submit`."""

from arpent.cli import main

if __name__ == "__main__":
    main()
