"""The entry point for ``python -m airside`` and for ``spark-submit``."""

from airside.cli import main

if __name__ == "__main__":
    main()
