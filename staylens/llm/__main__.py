"""Entry point for ``python -m staylens.llm`` and ``spark-submit``."""

from staylens.llm.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
