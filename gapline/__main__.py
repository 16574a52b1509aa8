"""CLI entry point. Run ``python -m gapline`` or pass this file to ``spark-submit``."""

from gapline.cli import main

if __name__ == "__main__":
    main()
