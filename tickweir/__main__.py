"""Entry point for ``python -m tickweir`` and ``spark-submit``."""

from tickweir.cli import main

if __name__ == "__main__":
    main()
