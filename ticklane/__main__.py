"""Entry point for ``python -m ticklane`` and for ``spark-submit``."""

from ticklane.cli import main

if __name__ == "__main__":
    main()
