"""Entry point for ``python -m daytally`` and ``spark-submit``."""

from daytally.cli import main

if __name__ == "__main__":
    main()
