"""Entry point for `python -m riskweave` and for `spark-submit`."""

from riskweave.cli import main

if __name__ == "__main__":
    main()
