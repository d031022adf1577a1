"""Entry point for ``python -m webevents`` and ``spark-submit``."""

from webevents.cli import main

if __name__ == "__main__":
    main()
