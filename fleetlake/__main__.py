"""Entry point for ``python -m fleetlake`` and for ``spark-submit``."""

from fleetlake.cli import main

if __name__ == "__main__":
    main()
