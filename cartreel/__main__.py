"""CLI entry point. Run ``python -m cartreel JOB ...`` or pass this file to ``spark-submit``."""

from cartreel.cli import main

if __name__ == "__main__":
    main()
