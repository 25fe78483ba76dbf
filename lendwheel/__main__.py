"""Entry point for ``python -m lendwheel`` and ``spark-submit``."""

from lendwheel.cli import main

if __name__ == "__main__":
    main()
