"""CLI entry point for ``python -m starload.llm`` and ``spark-submit``."""

from starload.llm.cli import main

if __name__ == "__main__":
    main()
