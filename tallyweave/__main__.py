"""Entry point for ``python -m tallyweave`` and for ``spark-submit``."""

from tallyweave.cli import main

if __name__ == "__main__":
    main()
