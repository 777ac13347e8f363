"""Entry point for ``python -m stayledger`` and ``spark-submit``."""

from stayledger.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
