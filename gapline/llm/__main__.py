"""Entry point for ``python -m gapline.llm`` and ``spark-submit``."""

from gapline.llm.cli import main

if __name__ == "__main__":
    main()
