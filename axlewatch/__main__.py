"""Entry point for `python -m axlewatch` and for `spark-submit`."""

from axlewatch.cli import main

if __name__ == "__main__":
    main()
