"""Entry point for ``python -m staylens`` and ``spark-submit``."""

from staylens.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
