"""CLI entry point for `python -m reachpoint` and `spark-submit`."""

from reachpoint.cli import main

if __name__ == "__main__":
    main()
