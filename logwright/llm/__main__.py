"""Entry point for ``python -m logwright.llm`` and spark-submit."""

from logwright.llm.cli import main

if __name__ == "__main__":
    main()
