"""CLI entry point for ``python -m threadwarden`` and ``spark-submit``."""

from threadwarden.cli import main

if __name__ == "__main__":
    main()
