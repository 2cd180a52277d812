"""Entry point for ``python -m stepledger`` and ``spark-submit``."""

from stepledger.cli import main

if __name__ == "__main__":
    main()
