"""CLI entry point. Run ``python -m tableprep``, or pass this file to ``spark-submit``."""

from tableprep.cli import main

if __name__ == "__main__":
    main()
