"""Entry point for ``python -m vitrine JOB --data DIR`` and application script for ``spark-submit``."""

from vitrine.cli import main

if __name__ == "__main__":
    main()
