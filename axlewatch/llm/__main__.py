"""Entry point for `python -m axlewatch.llm` and for `spark-submit`."""

from axlewatch.llm.commands import main

if __name__ == "__main__":
    main()
